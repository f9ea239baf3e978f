"""Source string parsing, glob matching and file format detection."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# File extensions of the supported RDF formats.
FORMAT_ENDINGS = {
    "ntriples": (".nt", ".nt.gz"),
    "nquads": (".nq", ".nq.gz"),
    "turtle": (".ttl", ".n3"),
}
LINE_FORMATS = ("ntriples", "nquads")
MATCH_ALL_GLOB = "**"
_WILDCARDS = {"**": ".*", "*": "[^/]*", "?": "[^/]"}


def split_comma_separated(text: str) -> list[str]:
    """Split a comma-separated string, stripping whitespace and dropping blank entries."""
    return [entry.strip() for entry in text.split(",") if entry.strip()]


def glob_to_regex(glob: str) -> str:
    """Convert a glob to a full-path regex. ``*`` and ``?`` match within a path segment, ``**`` across segments."""
    tokens = re.findall(r"\*\*|.", glob, re.DOTALL)
    return (
        r"(?s)\A"
        + "".join(_WILDCARDS.get(token) or re.escape(token) for token in tokens)
        + "(?!.)"
    )


def count_matching_globs(path: Column, source: str) -> Column:
    """Count the globs in a comma-separated source string that match a path."""
    return sum(
        (
            path.rlike(glob_to_regex(glob)).cast("int")
            for glob in split_comma_separated(source)
        ),
        lit(0),
    )


def file_format(path: Column, is_directory: Column) -> Column:
    """Return ``directory``, the RDF format for the path's extension (case-insensitive), or ``unknown``."""
    result = when(is_directory, "directory")
    for name, extensions in FORMAT_ENDINGS.items():
        result = result.when(
            path.rlike(rf"(?i)(?:{'|'.join(map(re.escape, extensions))})\z"), name
        )
    return result.otherwise("unknown")
