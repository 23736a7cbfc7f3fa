"""Column names that no input column has, for values an operator adds for itself."""

from __future__ import annotations

from collections.abc import Iterable


def free_name(taken: Iterable[str], wanted: str) -> str:
    """``wanted``, or it with underscores in front until no name is the same."""
    names = {name.lower() for name in taken}
    while wanted.lower() in names:
        wanted = "_" + wanted
    return wanted
