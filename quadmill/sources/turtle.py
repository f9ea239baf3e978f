"""Distribute Turtle and N3 files across the cluster and parse each file as a whole."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from quadmill.plans.python_tasks import map_rows
from quadmill.plans.sizing import ensure_parallelism
from quadmill.schemas import TRIPLE_COLUMNS, string_schema
from quadmill.sources.turtle_syntax import parse_files

PARSED_SCHEMA = f"file_id bigint, scope string, {string_schema(TRIPLE_COLUMNS)}, blank_nodes bigint, reason string"


def parse_turtle_files(contents: DataFrame, base_iri: str | None = None) -> DataFrame:
    """Parse each file's ``file_bytes`` into one row per distinct triple, with the file's ``blank_nodes`` count.

    A file with missing content or any parse error produces a single row with a ``reason`` instead of a triple.
    """
    files = ensure_parallelism(contents.select("file_id", "scope", "file_bytes"))
    return map_rows(files, partial(parse_files, base=base_iri), PARSED_SCHEMA)
