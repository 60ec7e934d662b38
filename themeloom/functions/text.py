"""Tokenization of raw reviews into words and of corpus lines into terms."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_remove,
    array_size,
    coalesce,
    collate,
    crc32,
    lit,
    lower,
    regexp_replace,
    rtrim,
    split,
    when,
)

# Java's \s matches only ASCII whitespace, so a non-breaking space is removed as punctuation.
PUNCTUATION = r"[^\p{L}\p{N}_\s]"
# Equivalent to PUNCTUATION. Explicitly listed characters are matched with a lookup table, so most
# of the text skips the slower Unicode category checks.
FAST_PUNCTUATION = f"[[^{string.ascii_letters} ]&&{PUNCTUATION}]"
WHITE_SPACE = r"\s"


def clean_words(text: Column) -> Column:
    """Tokenize a raw review into words, in order. Null text returns an empty array.

    The text is split on ASCII whitespace. Each token is lowercased and keeps only its letters,
    numbers and underscores; empty tokens are dropped. "Don't" becomes `dont`.
    """
    stripped = regexp_replace(coalesce(text, lit("")), FAST_PUNCTUATION, "")
    # The root collation makes the case mapping independent of the executor's locale.
    lowercased = lower(collate(stripped, "UNICODE")).cast("string")
    return array_remove(split(lowercased, WHITE_SPACE), "")


def line_terms(line: Column) -> Column:
    """Split a corpus line into terms on single spaces, without normalization.

    Only trailing empty terms are dropped, so leading and consecutive spaces produce empty terms.
    An empty line yields one empty term, and a line containing only spaces yields none.
    """
    trimmed = rtrim(line)
    only_spaces = (line != "") & (trimmed == "")
    return when(only_spaces, array().cast("array<string>")).otherwise(
        split(trimmed, " ")
    )


def join_terms(terms: Column) -> Column:
    """Join terms into one string, which is much smaller to shuffle than an array of short strings.

    Terms never contain spaces. Each is followed by one, which distinguishes `[]` from `[""]`.
    """
    return array_join(array_append(terms, ""), " ")


def split_terms(joined: Column) -> Column:
    """Split the output of `join_terms` back into the original terms."""
    parts = split(joined, " ")
    return F.slice(parts, 1, array_size(parts) - 1)


def hash_bucket(term: Column, n_buckets: int) -> Column:
    """Hash a term to a feature index: the CRC-32 of its bytes modulo `n_buckets`."""
    return (crc32(term.cast("binary")) % n_buckets).cast("int")
