"""Validation errors for input that can be rejected before any data is read."""


class RequestError(ValueError):
    """Raised when a search request is invalid."""


class MappingError(ValueError):
    """Raised when a declared schema is malformed or conflicts with an existing one."""


class InvalidFieldValueError(RequestError):
    """Raised when a query value is not valid for its field's type."""
