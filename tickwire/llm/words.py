"""Words of a text for comparisons between texts, on UTF-8 bytes."""

from __future__ import annotations

import re

# Digits, letters and everything beyond ASCII; applied after A-Z are lower-cased.
WORD = re.compile(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text: bytes) -> list[bytes]:
    return WORD.findall(text.lower())
