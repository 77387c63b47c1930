"""Exceptions that abort a job."""


class FeedweirError(Exception):
    """Base class for the errors this package raises explicitly."""


class StorageError(FeedweirError):
    """Raised when a storage location cannot be used safely."""


class SchemaError(FeedweirError):
    """Raised when an input does not have the required columns."""


class QualityGateError(FeedweirError):
    """Raised when a batch fails data quality checks and must not be loaded."""
