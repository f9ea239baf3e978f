"""Inverted text index that maps tokens to documents, term frequencies and positions.

A document's fields are ``text_values``, whose ``property`` is null, and the literals of each of its properties.
"""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    count,
    expr,
    flatten,
    inline,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from quadmill.functions.fields import group_entries, aggregate_array_by_key
from quadmill.functions.text import inverse_document_frequency, tf_saturation, words
from quadmill.plans.expressions import pushdown_barrier, null_safe_isin
from quadmill.plans.joins import prefilter, salted_join, union_all
from quadmill.plans.sizing import collect_if_small, ensure_parallelism
from quadmill.plans.staging import stage
from quadmill.schemas import DOCUMENT_KEY, TERM_KEY

POSTING_KEY = [*TERM_KEY, *DOCUMENT_KEY]
POSTINGS_SCHEMA = (
    "property string, token string, uri string, context string, field_len bigint, tf bigint, "
    "positions array<struct<value_no: int, position: int>>"
)
TOTALS_SCHEMA = "property string, documents bigint, tokens bigint"
# Up to this many properties are extracted individually; beyond that, grouping all of a document's entries is cheaper.
_FEW_FIELDS = 12


class TextIndex(Protocol):
    """Index lookups for ``terms`` (``property``, ``token``). Results may also include terms that were not requested."""

    def frequencies(self, terms: DataFrame) -> DataFrame:
        """Return one row per term and document, with ``tf``."""

    def weights(self, terms: DataFrame) -> DataFrame:
        """Return one row per term and document, with ``field_len`` and the BM25 ``weight``."""

    def occurrences(self, terms: DataFrame) -> DataFrame:
        """Return one row per occurrence, with the ``value_no`` of its value and its ``position`` in that value."""

    def postings(self, fields: DataFrame) -> Postings:
        """Return all postings of the fields listed in ``property``, for searches whose terms are not known up front."""


class TermFilter(NamedTuple):
    """Scan filters for the fields and tokens of a search. None matches all, and is used if there are too many to list."""

    properties: Collection[str | None] | None = None
    tokens: Collection[str] | None = None

    @classmethod
    def from_terms(cls, terms: DataFrame) -> TermFilter:
        rows = collect_if_small(terms.select(*TERM_KEY))
        if rows is None:
            return cls.from_fields(terms)
        return cls({row.property for row in rows}, {row.token for row in rows})

    @classmethod
    def from_fields(cls, fields: DataFrame) -> TermFilter:
        rows = collect_if_small(fields.select("property"))
        return cls(None if rows is None else {row.property for row in rows})

    def has_property(self) -> Column:
        return (
            lit(True)
            if self.properties is None
            else null_safe_isin("property", self.properties)
        )

    def has_token(self) -> Column:
        return (
            lit(True) if self.tokens is None else null_safe_isin("token", self.tokens)
        )

    def narrow(self, rows: DataFrame, terms: DataFrame) -> DataFrame:
        """Filter out unrequested terms before any shuffle, even if there were too many terms to collect."""
        rows = rows.where(self.has_property() & self.has_token())
        return prefilter(rows, terms, TERM_KEY) if self.tokens is None else rows


class DocumentScan:
    """A `TextIndex` without stored postings. Each lookup scans the relevant document fields once."""

    def __init__(self, documents: DataFrame):
        self.documents = documents

    def frequencies(self, terms: DataFrame) -> DataFrame:
        term_filter = TermFilter.from_terms(terms)
        token_rows = term_filter.narrow(
            _explode_tokens(_tokenize_fields(self.documents, term_filter)), terms
        )
        return token_rows.groupBy(*POSTING_KEY).agg(count("*").alias("tf"))

    def weights(self, terms: DataFrame) -> DataFrame:
        term_filter = TermFilter.from_terms(terms)
        field_len = size("words").cast("long")
        token_rows = _explode_tokens(
            _tokenize_fields(self.documents, term_filter).withColumn(
                "field_len", field_len
            )
        )
        # Null out the token and document key of unrequested tokens. Partial aggregation collapses them into a few rows
        # before the shuffle, and they still count towards the field totals.
        masked_columns = [
            when(term_filter.has_token(), col(column)).alias(column)
            for column in ("token", *DOCUMENT_KEY)
        ]
        counts = stage(
            token_rows.groupBy("property", *masked_columns, "field_len").agg(
                count("*").alias("tf")
            )
        )
        return with_bm25_weight(
            counts.where("token IS NOT NULL"), compute_field_totals(counts)
        )

    def occurrences(self, terms: DataFrame) -> DataFrame:
        term_filter = TermFilter.from_terms(terms)
        values = _fields(self.documents, term_filter).select(
            "*", posexplode("values").alias("value_no", "value")
        )
        token_rows = _explode_tokens(
            values.withColumn("words", words("value")).drop("values", "value")
        )
        return term_filter.narrow(token_rows, terms)

    def postings(self, fields: DataFrame) -> Postings:
        rows = stage(build_postings(self.documents, TermFilter.from_fields(fields)))
        return Postings(rows, compute_field_totals(rows))


class Postings(NamedTuple):
    """A `TextIndex` backed by materialised postings and per-field totals."""

    rows: DataFrame
    totals: DataFrame

    def of(self, terms: DataFrame) -> DataFrame:
        return TermFilter.from_terms(terms).narrow(self.rows, terms)

    def frequencies(self, terms: DataFrame) -> DataFrame:
        return self.of(terms).drop("positions")

    def weights(self, terms: DataFrame) -> DataFrame:
        return with_bm25_weight(self.frequencies(terms), self.totals)

    def occurrences(self, terms: DataFrame) -> DataFrame:
        return self.of(terms).select(*POSTING_KEY, inline("positions"))

    def postings(self, fields: DataFrame) -> Postings:
        return self._replace(
            rows=self.rows.where(TermFilter.from_fields(fields).has_property())
        )

    def vocabulary(self) -> DataFrame:
        return stage(self.rows.select(*TERM_KEY).distinct())


def build_postings(documents: DataFrame, wanted: TermFilter | None = None) -> DataFrame:
    """Build postings for all fields, or only those in ``wanted``. Each field is in one row, so no shuffle is needed."""

    def extract_occurrences(value: Column, value_no: Column) -> Column:
        def build_occurrence(word: Column, position: Column) -> Column:
            location = struct(value_no.alias("value_no"), position.alias("position"))
            return struct(lower(word).alias("token"), location.alias("place"))

        return transform(words(value), build_occurrence)

    def build_posting(first: Column, group: Column) -> Column:
        return struct(first["token"].alias("token"), group["place"].alias("positions"))

    postings = aggregate_array_by_key(
        col("found"), lambda occurrence: occurrence["token"], build_posting
    )
    return (
        _fields(documents, wanted or TermFilter())
        .withColumn(
            "found",
            pushdown_barrier(
                flatten(transform(sort_array("values"), extract_occurrences))
            ),
        )
        .selectExpr(
            "property", *DOCUMENT_KEY, "bigint(size(found)) AS field_len", "found"
        )
        .select("property", *DOCUMENT_KEY, "field_len", inline(postings))
        .selectExpr(
            *POSTING_KEY, "field_len", "bigint(size(positions)) AS tf", "positions"
        )
    )


def with_document_frequency(postings: DataFrame) -> DataFrame:
    """Add each term's document frequency (``df``) to the postings."""
    return salted_join(
        postings, postings.groupBy(*TERM_KEY).agg(count("*").alias("df")), TERM_KEY
    )


def compute_field_totals(postings: DataFrame) -> DataFrame:
    """Count the ``tokens`` in each field and the ``documents`` in which it has at least one token.

    A document's term frequencies sum to its field length, so documents can be counted without a distinct.
    """
    tokens_by_length = postings.groupBy("property", "field_len").agg(
        F.sum("tf").alias("tokens")
    )
    return tokens_by_length.groupBy("property").agg(
        F.sum(expr("tokens div field_len")).alias("documents"),
        F.sum("tokens").alias("tokens"),
    )


def with_bm25_weight(postings: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the BM25 ``weight`` to the postings, which must be complete for every term they contain."""
    document_frequencies = postings.groupBy(*TERM_KEY).agg(count("*").alias("df"))
    term_stats = salted_join(document_frequencies, totals, ["property"]).select(
        *TERM_KEY,
        inverse_document_frequency(col("df"), col("documents")).alias("idf"),
        (col("tokens") / col("documents")).alias("mean_len"),
    )
    weight = col("idf") * tf_saturation(col("tf"), col("field_len"), col("mean_len"))
    return salted_join(postings, term_stats, TERM_KEY).select(
        *POSTING_KEY, "field_len", weight.alias("weight")
    )


def diff_postings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the term-document pairs whose frequency changed, with ``tf_before`` and ``tf_after``."""
    combined = union_all(
        [
            before.selectExpr(*POSTING_KEY, "tf AS tf_before", "0L AS tf_after"),
            after.selectExpr(*POSTING_KEY, "0L AS tf_before", "tf AS tf_after"),
        ]
    )
    totals = combined.groupBy(*POSTING_KEY).agg(
        F.sum("tf_before").alias("tf_before"), F.sum("tf_after").alias("tf_after")
    )
    return totals.where("tf_before != tf_after")


def _fields(documents: DataFrame, wanted: TermFilter) -> DataFrame:
    """Return one row per document and requested field, with its ``property`` and ``values``."""

    def build_field(name: str | None) -> Column:
        values = (
            col("text_values")
            if name is None
            else F.filter("props", lambda e: e["property"] == name)["literal"]
        )
        return struct(
            lit(name).cast("string").alias("property"), values.alias("values")
        )

    if wanted.properties and len(wanted.properties) <= _FEW_FIELDS:
        fields = array(*map(build_field, sorted(wanted.properties, key=str)))
    else:
        fields = concat(array(build_field(None)), group_entries(col("props")))
    rows = ensure_parallelism(documents).select(*DOCUMENT_KEY, inline(fields))
    return rows.where(wanted.has_property() & (size("values") > 0))


def _tokenize_fields(documents: DataFrame, wanted: TermFilter) -> DataFrame:
    return (
        _fields(documents, wanted)
        .withColumn("words", words(array_join("values", " ")))
        .drop("values")
    )


def _explode_tokens(rows: DataFrame) -> DataFrame:
    """Explode the ``words`` array into one row per ``position`` and ``token``."""
    # With an inner explode, Spark would infer a filter on the array size and tokenise every text twice.
    exploded = rows.select(
        "*", posexplode_outer("words").alias("position", "word")
    ).where("word IS NOT NULL")
    return exploded.withColumn("token", lower("word")).drop("words", "word")
