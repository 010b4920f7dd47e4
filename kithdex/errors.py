"""Exceptions that callers can handle."""


class KithdexError(Exception):
    """Base class for this library's exceptions."""


class OutputExistsError(KithdexError):
    """The output path already exists. Jobs never overwrite existing output."""


class BadInputError(KithdexError):
    """Strict mode found invalid input that would otherwise be quarantined or skipped."""


class ScratchFolderError(KithdexError):
    """No shared scratch directory is configured on the cluster for intermediate tables."""


class UsageError(KithdexError):
    """A job received incompatible arguments."""
