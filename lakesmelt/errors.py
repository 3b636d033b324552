"""Exception types that callers can catch and handle separately."""


class LakesmeltError(Exception):
    """Base class for all errors raised explicitly by this library."""


class ConfigError(LakesmeltError, ValueError):
    """A run parameter or session setting is missing or invalid."""


class SourceError(LakesmeltError):
    """The source folder cannot be listed, or cannot be read in the expected format."""


class SchemaError(LakesmeltError):
    """A table lacks the columns or layout that an operation requires."""
