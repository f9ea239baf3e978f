"""Tokenization, BM25 scoring and highlighting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    concat,
    lit,
    log,
    lower,
    regexp_extract_all,
    transform,
    when,
)

# A token is a maximal run of these characters, lowercased. No stemming, stop word removal or accent folding.
WORD_CHARACTERS = r"\p{L}\p{N}"
# Standard BM25 parameters (Robertson and Zaragoza, 2009).
BM25_K1 = 1.2
B = 0.75
HIGHLIGHT_TAGS = ("<B>", "</B>")


def words(text: Column | str) -> Column:
    """Split text into tokens, preserving case."""
    return regexp_extract_all(text, lit(f"[{WORD_CHARACTERS}]+"), 0)


def tokens(text: Column | str) -> Column:
    """Split text into lowercase tokens. Splitting comes first because lowercasing can introduce combining marks."""
    return transform(words(text), lambda word: lower(word))


def distinct_tokens(text: Column | str) -> Column:
    return array_distinct(tokens(text))


def inverse_document_frequency(doc_freq: Column, doc_count: Column) -> Column:
    """Compute the BM25 IDF of a token that occurs in ``doc_freq`` of a field's ``doc_count`` documents."""
    return log(1 + (doc_count - doc_freq + 0.5) / (doc_freq + 0.5))


def tf_saturation(tf: Column, field_len: Column, avg_field_len: Column) -> Column:
    """Compute the term frequency component of BM25, normalized by field length."""
    return (BM25_K1 + 1) * tf / (tf + BM25_K1 * (1 - B + B * field_len / avg_field_len))


def highlight(
    text: Column | str, matched_tokens: Column, tags: tuple[str, str] = HIGHLIGHT_TAGS
) -> Column:
    """Return the full text with tags around every word whose token is in ``matched_tokens``."""
    segments = regexp_extract_all(
        text, lit(f"[{WORD_CHARACTERS}]+|[^{WORD_CHARACTERS}]+"), 0
    )

    def highlight_segment(segment: Column) -> Column:
        tagged = concat(lit(tags[0]), segment, lit(tags[1]))
        return when(array_contains(matched_tokens, lower(segment)), tagged).otherwise(
            segment
        )

    return array_join(transform(segments, highlight_segment), "")
