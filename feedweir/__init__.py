"""PySpark jobs that turn raw feeds into trusted tables, call lists and alerts."""

__version__ = "0.1.0"
