"""Match regular expressions from search requests against tokens inside Python tasks."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc


def full_match(tokens: pa.Array, regex: str) -> pa.Array | None:
    """Return a boolean mask of the tokens that fully match ``regex``, or None if the pattern is invalid.

    RE2 runs in linear time with bounded stack usage, so no pattern or token can hang or crash a task.
    """
    try:
        pc.match_substring_regex(pa.array([""]), regex)
        return pc.match_substring_regex(tokens, rf"(?s)\A(?:{regex})\z")
    except pa.ArrowInvalid:
        return None


def is_valid_regex(regex: str) -> bool:
    return full_match(pa.array([""]), regex) is not None


def tokens_by_regex(vocabulary: pa.Table, selectors: pa.Table) -> pa.Table:
    """Return ``selector``, ``property`` and ``token`` for each vocabulary token matching a selector's ``text``."""
    results = [vocabulary[:0].add_column(0, "selector", selectors["selector"][:0])]
    for selector, regex in zip(selectors["selector"], selectors["text"].to_pylist()):
        if (mask := full_match(vocabulary["token"], regex)) is not None:
            terms = vocabulary.filter(mask)
            results.append(
                terms.add_column(0, "selector", pa.repeat(selector, len(terms)))
            )
    return pa.concat_tables(results).select(["selector", "property", "token"])
