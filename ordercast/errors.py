"""Exceptions raised by jobs for invalid input."""


class OrdercastError(Exception):
    """Base class that lets callers distinguish invalid input from cluster failures."""


class MissingInputError(OrdercastError, FileNotFoundError):
    """A file, table, table version or saved model does not exist."""


class EmptyInputError(OrdercastError, ValueError):
    """An input exists but contains no usable data."""


class UnsupportedFormatError(OrdercastError, ValueError):
    """A file's format is not supported by any reader."""


class SettingsError(OrdercastError, ValueError):
    """A setting has an invalid value."""


class UnsafeOutputError(OrdercastError, ValueError):
    """Writing to an output path would overwrite data other than the job's previous output."""


class SchemaError(OrdercastError, ValueError):
    """A table is missing required columns, or a column has an unsupported type."""
