"""Document quality scoring using regularised quadratic discriminant analysis (QDA) on document statistics."""
