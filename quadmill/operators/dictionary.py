"""Dictionary encoding of RDF terms. Each binary id is a hash of its term, so encoding needs no join or shared counter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from quadmill.functions.terms import digest, resource_kind
from quadmill.plans.joins import SkewedTable
from quadmill.plans.staging import stage
from quadmill.schemas import OBJECT_COLUMNS, STATEMENT_COLUMNS

TERM_COLUMNS = ["kind", "term_value", "datatype", "lang"]


def _terms_by_slot() -> dict[str, list[Column]]:
    null_string = lit(None).cast("string")
    subject, graph = col("s"), col("g")
    return {
        "s": [resource_kind(subject), subject, null_string, null_string],
        "p": [lit("iri"), col("p"), null_string, null_string],
        "o": [col(column) for column in OBJECT_COLUMNS],
        "g": [resource_kind(graph), graph, null_string, null_string],
    }


def build_dictionary(statements: DataFrame) -> DataFrame:
    """Return one row per distinct term, with its ``term_id`` and its occurrence count across all statement slots."""
    terms = [
        struct(*(column.alias(name) for column, name in zip(term, TERM_COLUMNS)))
        for term in _terms_by_slot().values()
    ]
    return (
        statements.select(inline(array(*terms)))
        .where("term_value IS NOT NULL")
        .groupBy(*TERM_COLUMNS)
        .agg(count("*").alias("uses"))
        .select(*TERM_COLUMNS, digest(*TERM_COLUMNS).alias("term_id"), "uses")
    )


def encode_statements(statements: DataFrame) -> DataFrame:
    """Encode each statement as ``s_id``, ``p_id``, ``o_id`` and ``g_id``. ``g_id`` is null for the default graph."""
    return statements.select(
        *(
            when(term[1].isNotNull(), digest(*term)).alias(f"{slot}_id")
            for slot, term in _terms_by_slot().items()
        )
    )


def decode_statements(encoded: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Decode the output of `encode_statements`. The inputs should be materialised tables.

    Predicates and graphs have low cardinality, so the dictionary is first filtered to those terms to allow a broadcast join.
    """
    objects = dictionary.select("term_id", *TERM_COLUMNS).toDF("o_id", *OBJECT_COLUMNS)
    subjects = dictionary.selectExpr("term_id AS s_id", "term_value AS s")
    decoded = stage(
        SkewedTable(encoded, ["s_id"]).join(subjects, staged=True).drop("s_id")
    )
    for slot in ("p", "g"):
        join_key = f"{slot}_id"
        terms = dictionary.selectExpr(f"term_id AS {join_key}", f"term_value AS {slot}")
        decoded = SkewedTable(decoded, [join_key]).join(
            terms.join(encoded.select(join_key).distinct(), join_key, "semi"), "left"
        )
    return (
        SkewedTable(decoded, ["o_id"])
        .join(objects, staged=True)
        .select(*STATEMENT_COLUMNS)
    )
