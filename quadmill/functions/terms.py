"""Column expressions for RDF terms: N-Triples serialization, escaping and binary ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    decode,
    format_string,
    isnull,
    length,
    lit,
    lpad,
    octet_length,
    regexp_extract_all,
    replace,
    sha2,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

BLANK_PREFIX = "_:"
# Characters that N-Triples does not allow unescaped in an IRI, as the body of a regex character class.
IRI_FORBIDDEN = r'\x00-\x20<>"{}|^`\\'
# Escape sequences used when writing literals. The backslash must come first to avoid double escaping.
LITERAL_ESCAPES = {"\\": "\\\\", '"': '\\"', "\n": "\\n", "\r": "\\r"}
TERM_ID_BYTES = 16


def is_blank(resource: Column) -> Column:
    return resource.startswith(BLANK_PREFIX)


def resource_kind(resource: Column) -> Column:
    """Classify a subject or graph as ``bnode`` or ``iri``."""
    return when(is_blank(resource), "bnode").otherwise("iri")


def unescape(text: Column) -> Column:
    """Decode the well-formed escape sequences in an IRI or literal, from left to right."""

    def decode_segment(segment: Column) -> Column:
        escape_body = substring(segment, 2, 9)
        # Prepend a byte order mark for the decoder to consume, so that an escaped U+FEFF is preserved.
        code_point = concat(lit("0000FEFF"), lpad(substring(escape_body, 2, 8), 8, "0"))
        return (
            when(~segment.startswith("\\"), segment)
            .when(
                length(escape_body) == 1, translate(escape_body, "tbnrf", "\t\b\n\r\f")
            )
            .otherwise(decode(unhex(code_point), "UTF-32"))
        )

    segments = regexp_extract_all(text, lit(r"[^\\]++|\\u.{4}|\\U.{8}|\\."), 0)
    return when(
        text.contains("\\"), array_join(transform(segments, decode_segment), "")
    ).otherwise(text)


def format_iri(iri: Column) -> Column:
    forbidden_pattern = f"[{IRI_FORBIDDEN}]"

    def escape_segment(segment: Column) -> Column:
        return when(
            segment.rlike(forbidden_pattern), format_string("\\u%04X", F.ascii(segment))
        ).otherwise(segment)

    segments = regexp_extract_all(
        iri, lit(f"{forbidden_pattern}|[^{IRI_FORBIDDEN}]++"), 0
    )
    escaped = when(
        iri.rlike(forbidden_pattern),
        array_join(transform(segments, escape_segment), ""),
    ).otherwise(iri)
    return concat(lit("<"), escaped, lit(">"))


def format_resource(resource: Column) -> Column:
    """Serialize a subject or graph as N-Triples, returning null for the default graph."""
    return when(is_blank(resource), resource).otherwise(format_iri(resource))


def format_object(
    kind: Column, value: Column, datatype: Column, lang: Column
) -> Column:
    """Serialize an object as N-Triples, returning null if its kind is unknown."""
    escaped = value
    for character, escape in LITERAL_ESCAPES.items():
        escaped = replace(escaped, lit(character), lit(escape))
    suffix = coalesce(
        concat(lit("@"), lang), concat(lit("^^"), format_iri(datatype)), lit("")
    )
    return (
        when(kind == "literal", concat(lit('"'), escaped, lit('"'), suffix))
        .when(kind == "iri", format_iri(value))
        .when(kind == "bnode", value)
    )


def hash_strings(*cols: Column | str, seed: int = 0) -> Column:
    """Compute a null-safe 64-bit hash. Plain ``xxhash64`` skips nulls, so ``(a, null)`` and ``(null, a)`` collide."""
    return xxhash64(lit(seed), *cols, *map(isnull, cols))


def encode_composite_key(*cols: Column | str) -> Column:
    """Encode string columns as one length-prefixed key. Distinct tuples, including those with nulls, never collide."""
    lengths = [coalesce(octet_length(col), lit(-1)).cast("string") for col in cols]
    return concat_ws(" ", *lengths, *cols)


def digest(*cols: Column | str) -> Column:
    """Compute a deterministic 128-bit id for a tuple of strings, stable across loads."""
    return unhex(
        substring(sha2(encode_composite_key(*cols), 256), 1, 2 * TERM_ID_BYTES)
    )
