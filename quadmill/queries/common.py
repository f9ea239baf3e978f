"""The register's namespaces, plus input readers and output helpers shared by several jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from quadmill.functions.terms import BLANK_PREFIX, is_blank
from quadmill.operators.documents import normalise_documents
from quadmill.plans.staging import new_scratch_path
from quadmill.sources.delivery import RdfSource
from quadmill.sources.tables import read_table

VOCABULARY_NS = "http://example.org/v/"
RESOURCE_NS = "http://example.org/id/"
GRAPH_NS = "http://example.org/graph/"
DATATYPE_NS = "http://example.org/type/"


def terms(*names: str) -> list[str]:
    """Return the full IRIs of predicates or classes in the register's vocabulary."""
    return [VOCABULARY_NS + name for name in names]


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    return output or new_scratch_path(spark, "output")


def read_quads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quads")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalise_documents(read_table(spark, data_dir, "search_docs"))


def read_delivery(
    spark: SparkSession, data_dir: str, scope: Column | None = None
) -> RdfSource:
    files, lines = (
        read_table(spark, data_dir, name) for name in ("rdf_files", "rdf_lines")
    )
    return RdfSource.from_tables(files, lines, scope)


def mask_blank_node_labels(df: DataFrame) -> DataFrame:
    """Replace every blank node label with ``_:``, since the labels generated during loading are arbitrary."""
    conditions = {
        name: is_blank(col(name))
        for name in ("s", "g", "uri", "context")
        if name in df.columns
    }
    if "o_value" in df.columns:
        conditions["o_value"] = col("o_kind") == "bnode"
    return df.withColumns(
        {
            name: when(cond, BLANK_PREFIX).otherwise(col(name))
            for name, cond in conditions.items()
        }
    )
