"""Silver and gold layer table definitions, expressed as DataFrame transformations."""
