"""Word splitting shared by the corpus operators, for native columns and for
Python workers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII characters that never belong to a word: everything but digits, letters
# and (outside ASCII) any other character.
NON_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
ASCII_SPACE = r"[\x20\x09-\x0D]+"

# The same words on lower-cased UTF-8 bytes, where every byte of a non-ASCII
# character is above 0x7F.
WORD_BYTES = re.compile(rb"[0-9a-z\x80-\xff]+")


def word_list(text: str | None) -> list[bytes]:
    """Lower-cased words of a text as UTF-8; only A-Z change case."""
    return WORD_BYTES.findall(text.encode("utf-8", "replace").lower()) if text else []


def split_words(text: Column, separators: str) -> Column:
    """Words between runs of separator characters; NULL text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def count_words(text: Column, separators: str) -> Column:
    """Number of words, without building a second array: a text that starts or
    ends with a separator yields one empty piece there."""
    pieces = F.split(F.coalesce(text, F.lit("")), separators)
    empty_ends = (
        F.when(F.size(pieces) == 1, (F.element_at(pieces, 1) == "").cast("int"))
        .otherwise((F.element_at(pieces, 1) == "").cast("int") + (F.element_at(pieces, -1) == "").cast("int"))
    )
    return (F.size(pieces) - empty_ends).cast("long")
