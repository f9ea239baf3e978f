"""Synthetic text and DataFrame helpers for the text operator tests."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql.functions import lit

from quadmill.plans.staging import create_local_df

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "vé",
    "sha",
    "ñor",
    "pe",
    "dul",
    "zi",
    "bra",
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Null, empty, whitespace-only, single-word, non-ASCII and very long inputs.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï çödé 𝔘 İ 中文\u00a0x\u2028y \x00 z",
    "x" * 70_000,
    "a b\n" * 9000,
]


def prose(seed: int, length: int = 120) -> str:
    """Generate ``length`` synthetic words, determined by ``seed``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words((text or "").translate(_LOWER))


def corpus(spark, texts, *conflicting_cols: str):
    """Build a documents DataFrame from texts (numbered from 0) or ``(doc_id, text)`` pairs.

    ``conflicting_cols`` adds extra columns whose names collide with those an operator uses internally.
    """
    records = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    docs = create_local_df(spark, records, "doc_id bigint, text string")
    return docs.withColumns({name: lit("extra") for name in conflicting_cols})


def collect_by_id(df, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}
