"""Text normalization and word tokenization for the classifiers.

A word is a run of characters other than whitespace, digits, punctuation and symbols. Unlike
matching on a letter character class, this keeps combining marks within their words.
"""

from __future__ import annotations

import re

_ASCII_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_ASCII_NON_LETTERS_TO_SPACES = bytes.maketrans(
    _ASCII_NON_LETTERS, b" " * len(_ASCII_NON_LETTERS)
)
# Latin-1 symbols, general and CJK punctuation, and emoji, followed by their UTF-8 lead bytes.
_UNICODE_SYMBOL_PATTERN = re.compile(r"[\x80-\xbf -⯿　-〿\U0001f000-\U0001faff]")
_UNICODE_SYMBOL_LEAD_BYTES = b"\xc2\xe2\xe3\xf0"


def tokenize_words(text: bytes) -> list[str]:
    """Split UTF-8 text into lowercase words."""
    return normalize_text(text).split()


def normalize_text(text: bytes) -> str:
    """Lowercase UTF-8 text and replace every non-word character with a space."""
    lowercased = (
        text.translate(_ASCII_NON_LETTERS_TO_SPACES).decode(errors="ignore").lower()
    )
    if any(lead_byte in text for lead_byte in _UNICODE_SYMBOL_LEAD_BYTES):
        return _UNICODE_SYMBOL_PATTERN.sub(" ", lowercased)
    return lowercased
