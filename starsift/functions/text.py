"""Whitespace stripping, tokenization and sentence splitting.

There are three sentence splitters because different outputs depend on different splitting rules.
For ``"A. b.. ."`` they return:

* :func:`raw_sentences`: ``["A", " b", "", " ", ""]``
* :func:`lowered_sentences`: ``["a", " b", " "]``
* :func:`trimmed_sentences`: ``["A", "b"]``
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    array_size,
    btrim,
    lit,
    lower,
    regexp_extract_all,
    split,
    transform,
)

# Unicode's White_Space characters, plus the separators U+001C to U+001F.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A run of non-whitespace. Java matches the Unicode property ten times faster than an explicit list.
_TOKEN_PATTERN = r"[^\p{IsWhite_Space}\x1c-\x1f]+"


def strip_text(text: Column | str) -> Column:
    """Strip all leading and trailing whitespace; Spark's ``trim`` only removes spaces."""
    return btrim(text, lit(WHITESPACE))


def tokens(text: Column | str) -> Column:
    """Split on whitespace into non-empty tokens, preserving case and punctuation."""
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def words(text: Column | str) -> Column:
    """Extract the maximal runs of Unicode letters from the lowercased text."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def raw_sentences(text: Column | str) -> Column:
    """Split the stripped text on periods. Joining the segments with ``.`` restores it."""
    return _split_on_periods(strip_text(text))


def lowered_sentences(text: Column | str) -> Column:
    """Split the lowercased text on periods, dropping empty segments but preserving whitespace."""
    return array_remove(_split_on_periods(lower(text)), "")


def trimmed_sentences(text: Column | str) -> Column:
    """Split the text on periods, stripping each segment and dropping blank ones."""
    return array_remove(transform(_split_on_periods(text), strip_text), "")


def sentence_count(text: Column | str) -> Column:
    """Count the sentences that :func:`lowered_sentences` returns; null if the text is null."""
    return array_size(array_remove(_split_on_periods(text), ""))


def _split_on_periods(text: Column | str) -> Column:
    return split(text, r"\.", -1)
