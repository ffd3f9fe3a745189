"""Validation errors raised before a job writes any output."""

from collections.abc import Iterable


class SettingsError(ValueError):
    """Raised when job settings are missing, unknown or inconsistent."""


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


class UnknownFormatError(ValueError):
    """Raised when a target's extension does not match a supported file format."""


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise :class:`MissingColumnsError` if any required column is missing. Names must match exactly."""
    missing = sorted(set(required) - set(available))
    if missing:
        raise MissingColumnsError(f"missing from {source}: {', '.join(missing)}")
