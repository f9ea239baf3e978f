"""Read a delivery (a set of RDF files in mixed formats) as a single table of statements."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    lit,
    sha2,
    substr,
    substring,
    when,
)

from quadmill.functions.paths import (
    FORMAT_ENDINGS,
    LINE_FORMATS,
    file_format,
    count_matching_globs,
)
from quadmill.functions.terms import BLANK_PREFIX, is_blank, encode_composite_key
from quadmill.plans.joins import salted_join, union_all
from quadmill.plans.sizing import ensure_parallelism
from quadmill.plans.staging import (
    HIGH_COMPRESSION_CODEC,
    insert_if_absent,
    stage_measured,
)
from quadmill.schemas import STATEMENT_COLUMNS
from quadmill.sources.lines import parse_lines
from quadmill.sources.turtle import parse_turtle_files

log = logging.getLogger(__name__)

REJECT_COLUMNS = ["file_id", "file_path", "line_no", "reason", "raw_text"]
SCOPE_DIGITS = 20


class BadSyntaxError(ValueError):
    """Raised in strict mode when a line or file has a syntax error."""


@dataclass(frozen=True)
class RdfSource:
    """A listing of RDF files together with their contents.

    ``files`` has ``file_id``, ``file_path``, ``format`` and a ``scope`` that prevents blank node collisions between
    files. ``lines`` (``file_id``, ``line_no``, ``line_text``) holds the N-Triples and N-Quads files, and
    ``contents`` (``file_id``, ``file_bytes``) holds the Turtle files. Contents of unlisted files are ignored.

    With ``shared_labels``, a blank node label identifies the same node in every file, as in a multi-part dump.
    ``base_iri`` resolves relative IRIs in Turtle files that declare no base.
    """

    files: DataFrame
    lines: DataFrame
    contents: DataFrame
    shared_labels: bool = False
    base_iri: str | None = None

    @classmethod
    def from_tables(
        cls, listing: DataFrame, lines: DataFrame, scope: Column | None = None
    ) -> RdfSource:
        """Create a source from files already loaded into the ``rdf_files`` and ``rdf_lines`` tables."""
        files = listing.select(
            "file_id",
            "file_path",
            file_format(col("file_path"), col("is_directory")).alias("format"),
            (blank_node_scope() if scope is None else scope).alias("scope"),
        )
        return cls(files, lines, listing.select("file_id", "file_bytes"))

    def matching(self, patterns: str) -> RdfSource:
        """Filter files by comma-separated glob patterns, keeping one row per file with its match count in ``globs``."""
        with_match_counts = self.files.withColumn(
            "globs", count_matching_globs(col("file_path"), patterns)
        )
        return replace(self, files=with_match_counts.where("globs > 0"))

    def parsed_lines(self, formats: Sequence[str] = LINE_FORMATS) -> DataFrame:
        """Parse the files in the given formats with `parse_lines`."""
        return parse_lines(
            salted_join(
                ensure_parallelism(self.lines), self._files_in(*formats), ["file_id"]
            )
        )

    def parsed_turtle(self) -> DataFrame:
        """Parse the Turtle files with `parse_turtle_files`."""
        return parse_turtle_files(
            self.contents.join(self._files_in("turtle"), "file_id"), self.base_iri
        )

    def line_records(self) -> DataFrame:
        """Return the subset of `records` that comes from N-Triples and N-Quads files."""
        is_malformed = col("status") == "bad"
        record_columns = {
            "p": when(col("status") == "valid", col("p")),
            "reason": when(is_malformed, "bad_syntax"),
            "raw_text": when(is_malformed, col("line_text")),
        }
        return self._scope_blank_nodes(
            self.parsed_lines()
            .withColumns(record_columns)
            .drop("line_text", "format", "status")
        )

    def records(self) -> DataFrame:
        """Return all records, with ``p`` set for statements and ``reason`` for skipped files and malformed lines."""
        reason = when(col("format") == "directory", "directory").otherwise(
            "unknown_format"
        )
        skipped = self._files_in("directory", "unknown").select(
            "file_id", reason.alias("reason")
        )
        turtle = (
            self.parsed_turtle()
            .withColumn("g", lit(None).cast("string"))
            .drop("blank_nodes")
        )
        return union_all(
            [self.line_records(), self._scope_blank_nodes(turtle), skipped]
        )

    def statements(self) -> DataFrame:
        """Return the statements from valid lines and valid Turtle files with their ``file_id``, keeping duplicates."""
        return select_statements(self.records())

    def rejects(self, staged_records: DataFrame | None = None) -> DataFrame:
        """Return the skipped files and malformed lines with their rejection reasons."""
        rejected = self._numbered(staged_records).where("reason IS NOT NULL")
        return salted_join(
            rejected, self.files.select("file_id", "file_path"), ["file_id"]
        ).select(*REJECT_COLUMNS)

    def read(self, quarantine_path: str, strict: bool = False) -> DataFrame:
        """Parse the files once, insert new rejects into the quarantine table, and return the `statements`.

        With ``strict``, any syntax error raises `BadSyntaxError` after the rejects are written.
        """
        records, metrics = stage_measured(
            self.records(),
            HIGH_COMPRESSION_CODEC,
            skipped=count("reason"),
            errors=count_if(col("reason") == "bad_syntax"),
        )
        insert_if_absent(self.rejects(records), quarantine_path, REJECT_COLUMNS)
        if strict and metrics["errors"]:
            raise BadSyntaxError(
                f"{metrics['errors']} lines or files have bad syntax; see {quarantine_path}"
            )
        if metrics["skipped"]:
            log.warning(
                "Skipped %d lines or files; see %s", metrics["skipped"], quarantine_path
            )
        return select_statements(records)

    def report(self) -> DataFrame:
        """Report statement and error counts, first malformed line and pass/fail status per file of a known format."""
        file_stats = (
            self._numbered(None)
            .groupBy("file_id")
            .agg(
                count("p").alias("statements"),
                count("reason").alias("errors"),
                F.min(when(col("reason").isNotNull(), col("line_no"))).alias(
                    "first_bad_line"
                ),
            )
        )
        return (
            self.files.where(col("format").isin(*FORMAT_ENDINGS))
            .select("file_id", "file_path", "format")
            .join(file_stats, "file_id", "left")
            .fillna(0, ["statements", "errors"])
            .withColumn("passed", col("errors") == 0)
        )

    def _files_in(self, *formats: str) -> DataFrame:
        return self.files.where(col("format").isin(*formats)).select(
            "file_id", "format", "scope"
        )

    def _scope_blank_nodes(self, records: DataFrame) -> DataFrame:
        def apply_scope(column_name: str, is_bnode: Column) -> Column:
            label = substr(column_name, lit(len(BLANK_PREFIX) + 1))
            # Anonymous Turtle blank nodes (numbered -1, -2, ...) are always scoped to their file.
            is_file_scoped = (
                is_bnode & label.startswith("-") if self.shared_labels else is_bnode
            )
            return when(
                is_file_scoped, concat(lit(BLANK_PREFIX), "scope", lit("_"), label)
            ).otherwise(col(column_name))

        return records.withColumns(
            {
                "s": apply_scope("s", is_blank(col("s"))),
                "o_value": apply_scope("o_value", col("o_kind") == "bnode"),
                "g": apply_scope("g", is_blank(col("g"))),
            }
        ).drop("scope")

    def _numbered(self, staged_records: DataFrame | None) -> DataFrame:
        """Return the records with a file-relative ``line_no``, which rows from ``rdf_lines`` already have."""
        return self.records() if staged_records is None else staged_records


def blank_node_scope() -> Column:
    """Hash the file ID and path into a scope that keeps blank node labels stable across reads."""
    file_key = encode_composite_key(col("file_id").cast("string"), "file_path")
    return substring(sha2(file_key, 256), 1, SCOPE_DIGITS)


def select_statements(records: DataFrame) -> DataFrame:
    return records.where("p IS NOT NULL").select("file_id", *STATEMENT_COLUMNS)
