"""Tests for the output files and rerun behaviour of the built-in jobs."""

from __future__ import annotations

from pathlib import Path

import pytest

from quadmill.queries import graph, loading, places, profiling, reading, store
from quadmill.sources.delivery import BadSyntaxError
from quadmill.storage.quad_store import QuadStore
from tests.support import list_files, rows
from tests.test_store import assert_store_contents


@pytest.mark.parametrize(
    "job",
    [
        loading.fulltext_initial_load,
        loading.fulltext_incremental_load,
        store.merge_cardinalities,
    ],
)
def test_rerun_into_same_directory_is_idempotent(spark, small_dir, tmp_path, job):
    first_run_rows = rows(job(spark, small_dir, str(tmp_path)))
    written_files = list_files(tmp_path)
    assert (
        first_run_rows
        and rows(job(spark, f"{small_dir}/", str(tmp_path))) == first_run_rows
    )
    assert list_files(tmp_path) == written_files


def test_refresh_keeps_tables_consistent_and_is_idempotent(spark, small_dir, tmp_path):
    changes_df = loading.refresh_resources(spark, small_dir, str(tmp_path))
    added, removed = changes_df.groupBy().sum("added", "removed").first()
    refreshed_store = QuadStore(spark, f"{tmp_path}/store")
    written_files = list_files(tmp_path)
    assert (
        removed
        and refreshed_store.size()
        == store.distinct_quads(spark, small_dir).count() + added - removed
    )
    assert_store_contents(refreshed_store, rows(refreshed_store.statements()))
    assert (
        loading.refresh_resources(spark, small_dir, str(tmp_path))
        .where("added + removed > 0")
        .isEmpty()
    )
    assert list_files(tmp_path) == written_files


def test_bulk_load_resume_simulates_failure_between_writes(spark, small_dir, tmp_path):
    stored_counts = rows(
        loading.bulk_load_resume(spark, small_dir, str(tmp_path)), "stored"
    )
    (stored_count,), quad_store = stored_counts[-1], QuadStore(spark, str(tmp_path))
    assert quad_store.snapshot().version == len(stored_counts) > 2
    (orphaned_layer,) = quad_store.unused_layers()
    assert len(list(Path(orphaned_layer.removeprefix("file:")).iterdir())) == 2
    assert rows(quad_store.counters().groupBy("stat").sum("n")) == [
        ("C", stored_count),
        ("P", stored_count),
        ("PO", stored_count),
    ]
    assert quad_store.size() == stored_count


def test_strict_validation_fails_after_writing_its_report(spark, small_dir, tmp_path):
    with pytest.raises(BadSyntaxError):
        reading.validate_sources(spark, small_dir, str(tmp_path), strict=True)
    assert not spark.read.parquet(f"{tmp_path}/report").where("NOT passed").isEmpty()


def test_ill_typed_literals_are_quarantined(spark, small_dir, tmp_path):
    invalid_count = sum(
        row.invalid
        for row in profiling.check_typed_literals(
            spark, small_dir, str(tmp_path)
        ).collect()
    )
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == invalid_count > 0


def test_invalid_radius_requests_are_reported(spark, small_dir, tmp_path):
    places.search_radius(spark, small_dir, str(tmp_path))
    reasons = {
        reason
        for (reason,) in rows(
            spark.read.parquet(f"{tmp_path}/invalid_requests"), "reason"
        )
    }
    assert reasons == {"no_property", "bad_centre", "bad_radius", "unsupported_unit"}


def test_infer_types_writes_only_new_statements(spark, small_dir, tmp_path):
    inferred_types = rows(
        graph.infer_types(spark, small_dir, str(tmp_path)).where("depth > 0"),
        "uri",
        "class_uri",
    )
    assert (
        inferred_types
        and rows(spark.read.parquet(f"{tmp_path}/statements"), "s", "o_value")
        == inferred_types
    )
