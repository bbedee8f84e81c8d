"""A Spark data warehouse for B2B product usage analytics."""

__version__ = "0.1.0"
