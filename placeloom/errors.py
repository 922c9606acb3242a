"""Exceptions that job callers are expected to handle."""


class PlaceloomError(Exception):
    """Base class for all library exceptions."""


class SpecError(PlaceloomError, ValueError):
    """A spec or setting is incomplete or inconsistent."""


class EmptyExportError(PlaceloomError):
    """There are no records to export. Any previous export is left unchanged."""


class StorageError(PlaceloomError):
    """A folder cannot be used safely."""


class EncodingError(PlaceloomError):
    """The output encoding cannot represent the text. Any previous export is left unchanged."""
