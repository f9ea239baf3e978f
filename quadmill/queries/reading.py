"""Queries that read and validate a delivery of RDF files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from quadmill.functions.paths import MATCH_ALL_GLOB
from quadmill.operators import blank_nodes, statements
from quadmill.plans.staging import stage, write_measured, write_table
from quadmill.queries.common import (
    mask_blank_node_labels,
    resolve_output_dir,
    read_delivery,
    read_quads,
)
from quadmill.schemas import STATEMENT_COLUMNS, TRIPLE_COLUMNS
from quadmill.sources.delivery import BadSyntaxError

WEEKLY_SOURCE = (
    "/upload/register/*.nt , /upload/filings-202?/*,/upload/register/dump-*, /upload/models/*,,"
    "/upload/*/DUMP-*,/upload/absent/*"
)


def list_sources(
    spark: SparkSession, data_dir: str, source: str = WEEKLY_SOURCE
) -> DataFrame:
    """List the files matching the globs in ``source``, with each file's format and number of matching globs."""
    return (
        read_delivery(spark, data_dir)
        .matching(source)
        .files.select("file_id", "file_path", "format", "globs")
    )


def read_rdf(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: str = MATCH_ALL_GLOB,
) -> DataFrame:
    """Parse each matching file into statements according to its format, and quarantine unreadable input."""
    delivery = read_delivery(spark, data_dir).matching(source)
    return mask_blank_node_labels(
        delivery.read(f"{resolve_output_dir(spark, output)}/quarantine")
    )


def read_ntriples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one triple per valid line of the N-Triples files."""
    lines = read_delivery(spark, data_dir).parsed_lines(["ntriples"])
    return lines.where("status = 'valid'").select("file_id", "line_no", *TRIPLE_COLUMNS)


def read_nquads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one statement, including its graph, per valid line of the N-Quads files."""
    lines = read_delivery(spark, data_dir).parsed_lines(["nquads"])
    return lines.where("status = 'valid'").select(
        "file_id", "line_no", *STATEMENT_COLUMNS
    )


def read_turtle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct triples of each valid Turtle file, with the file's blank node count."""
    triples = read_delivery(spark, data_dir).parsed_turtle().where("reason IS NULL")
    return mask_blank_node_labels(
        triples.select("file_id", *TRIPLE_COLUMNS, "blank_nodes")
    )


def read_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every file and line that a load would skip to a quarantine table, with the rejection reason."""
    return write_table(
        read_delivery(spark, data_dir).rejects(),
        f"{resolve_output_dir(spark, output)}/quarantine",
    )


def validate_sources(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write a per-file validation report. With ``strict``, raise on any invalid file so that a load fails fast."""
    path = f"{resolve_output_dir(spark, output)}/report"
    validation_results = read_delivery(spark, data_dir).report()
    report, metrics = write_measured(
        validation_results, path, failed=count_if(~col("passed"))
    )
    if strict and metrics["failed"]:
        raise BadSyntaxError(f"{metrics['failed']} files have errors; see {path}")
    return report.drop("file_path")


def union_quads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the statements from line-based files, Turtle files and earlier loads, keeping duplicates."""
    return mask_blank_node_labels(_union_source_and_store(spark, data_dir))


def diff_dump_and_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the statements found only in the files or only in the store, and return counts per graph and predicate.

    Statements with blank nodes are excluded because their labels cannot be compared across sources.
    """
    source_quads = statements.drop_blank_nodes(
        read_delivery(spark, data_dir).statements()
    )
    diff = stage(
        statements.diff_statements(
            source_quads, statements.drop_blank_nodes(read_quads(spark, data_dir))
        )
    )
    write_table(
        diff.where("side != 'both'"), f"{resolve_output_dir(spark, output)}/differences"
    )
    column_by_side = {"files": "only_files", "store": "only_store", "both": "in_both"}
    counts = (
        count_if(col("side") == side).alias(name)
        for side, name in column_by_side.items()
    )
    return diff.groupBy("g", "p").agg(*counts)


def canonical_blank_nodes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write source and stored blank-node statements with canonical labels, so that identical structures match."""
    canonical = blank_nodes.canonicalise(_union_source_and_store(spark, data_dir))
    return write_table(canonical, f"{resolve_output_dir(spark, output)}/statements")


def _union_source_and_store(spark: SparkSession, data_dir: str) -> DataFrame:
    source_quads = read_delivery(spark, data_dir).statements()
    return source_quads.select(*STATEMENT_COLUMNS).unionByName(
        read_quads(spark, data_dir).select(*STATEMENT_COLUMNS)
    )
