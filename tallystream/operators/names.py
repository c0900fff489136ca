"""Names for the temporary helper columns that operators add to their input."""

import uuid

_SUFFIX = uuid.uuid4().hex[:8]


def helper_name(purpose: str) -> str:
    """Return a column name with a random per-process suffix to avoid collisions. Never write such a column to storage."""
    return f"_{purpose}_{_SUFFIX}"
