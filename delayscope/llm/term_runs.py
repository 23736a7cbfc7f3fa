"""Words of single texts as Python strings, with bounded memory for long texts."""

from __future__ import annotations

import re
from collections.abc import Iterator

PIECE = 1 << 20  # characters whose words are listed at once


def ascii_lower(text: str) -> str:
    """The text with A to Z in lower case and all other characters as they are."""
    return text.encode().lower().decode()


def word_lists(text: str, word: re.Pattern, piece: int = PIECE) -> Iterator[list[str]]:
    """All matches of ``word`` in order, a list for each piece of the text.

    ``word`` matches runs of one class of characters, so a piece can end where
    the run that reaches over its end does.
    """
    at = 0
    while at < len(text):
        end = at + piece
        if end < len(text) and (rest := word.match(text, end)):
            end = rest.end()
        yield word.findall(text, at, end)
        at = end
