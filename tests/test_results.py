"""Compare each built-in job with its reference SQL query.

Jobs run on edge-case tables, on the same tables with large-input plans, and on empty tables.
"""

from __future__ import annotations

import importlib
import re

import pytest

from quadmill.cli import get_available_jobs
from quadmill.queries import documents_sql
from tests.support import assert_same_table, connect_duckdb

JOBS = get_available_jobs()
# Versions depend on micro-batch boundaries and assigned IDs are arbitrary, so these columns are not compared.
NONDETERMINISTIC_COLUMNS = {
    "stream_fulltext_merge": ["doc_version"],
    "bulk_load_encoded": ["id_before", "id_after"],
}
# These jobs are covered as part of another job, so they only need to run in the "awkward" setting.
SUB_JOB_PATTERN = re.compile(
    r"filter_.*|count_by_.*|write_[spoc]{4}|write_graph_indexes|search_(property|subject)|convert_.*"
)


def definition(job_name: str) -> str | None:
    if job_name == "stream_fulltext_merge":
        return documents_sql.MERGE_VALUES
    return getattr(
        importlib.import_module(f"{JOBS[job_name].__module__}_sql"),
        job_name.upper(),
        None,
    )


@pytest.mark.parametrize(
    ("setting", "name"),
    [
        (setting, name)
        for setting in ("awkward", "cramped", "empty")
        for name in JOBS
        if definition(name)
        and (setting == "awkward" or not SUB_JOB_PATTERN.fullmatch(name))
    ],
)
def test_job_matches_reference_sql(job_results, job_settings, name, setting):
    expected = (
        connect_duckdb(job_settings[setting][1]).sql(definition(name)).to_arrow_table()
    )
    ignored_columns = NONDETERMINISTIC_COLUMNS.get(name, [])
    assert_same_table(
        job_results[name, setting].result().drop_columns(ignored_columns),
        expected.drop_columns(ignored_columns),
    )


@pytest.mark.parametrize("name", [name for name in JOBS if not definition(name)])
@pytest.mark.parametrize("setting", ["awkward", "empty"])
def test_job_without_reference_sql_returns_rows_only_for_nonempty_input(
    job_results, name, setting
):
    assert bool(job_results[name, setting].result().num_rows) == (setting == "awkward")
