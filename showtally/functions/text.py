"""Column expressions for tokenizing and normalizing text."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are delimited by Unicode whitespace and the four separator controls U+001C to U+001F.
_WORD_PATTERN = r"(?U)[^\s\x1c-\x1f]+"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return F.transform(F.array(value), func)[0]


def words(text: Column | str) -> Column:
    """Split ``text`` into words without normalizing them."""
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def is_blank(text: Column) -> Column:
    """Return whether ``text`` contains no words."""
    return ~text.rlike(_WORD_PATTERN)


def tokens(text: Column | str) -> Column:
    """Split ``text`` into lowercase ASCII alphanumeric tokens.

    Tokens are extracted before lowercasing, because a few non-ASCII characters lowercase to ASCII
    letters.
    """
    raw_tokens = F.regexp_extract_all(text, F.lit(r"\p{Alnum}+"), 0)
    return F.transform(raw_tokens, F.lower)


def normalize_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, collapse spaces, tabs and line breaks to single spaces, and trim."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.trim(F.regexp_replace(lowercased, r"[ \t\n\r]+", " "))
