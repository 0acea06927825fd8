"""Names for helper columns that cannot clash with columns of the input."""

from __future__ import annotations

from collections.abc import Iterable


def free_name(taken: Iterable[str], base: str) -> str:
    """``base``, with underscores added until no column of ``taken`` has that name (Spark ignores case)."""
    used = {name.lower() for name in taken}
    while base.lower() in used:
        base += "_"
    return base
