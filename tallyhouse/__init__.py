"""A PySpark sales warehouse: CSV feeds to bronze, silver and gold layers, with audits and analytics."""

__version__ = "0.1.0"
