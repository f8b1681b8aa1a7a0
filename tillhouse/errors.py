"""Exceptions for job failures that the user can act on."""


class TillhouseError(Exception):
    """Base class for errors that the CLI prints without a stack trace."""


class MissingColumnsError(TillhouseError):
    """An input is missing required columns."""


class TableUnavailableError(TillhouseError):
    """A warehouse table was never built, or its last write did not finish."""


class TiedQuintilesError(TillhouseError):
    """Customers cannot be split into quintiles because too many values are tied."""


class ConfigurationError(TillhouseError):
    """A setting or argument is missing or invalid for this cluster."""


class NotConvergedError(TillhouseError):
    """A model failed to converge and was not saved."""
