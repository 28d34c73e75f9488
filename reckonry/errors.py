"""Exceptions raised by reckonry jobs."""


class ReckonryError(Exception):
    """Base class for the library's exceptions."""


class SchemaDrift(ReckonryError):
    """Columns or types differ from the declared or stored schema."""


class CheckFailed(ReckonryError):
    """A data quality check found rows that must not be published. All are saved at ``path``."""

    def __init__(self, message: str, path: str | None = None):
        super().__init__(message)
        self.path = path


class ConcurrentWrite(ReckonryError):
    """Another run published a table while this one was writing it."""
