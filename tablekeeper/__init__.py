"""PySpark jobs for incremental maintenance of an online shop's tables."""

__version__ = "0.1.0"
