"""Tests for the scalability utilities and the physical plans of key queries."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from quadmill.filesystem import FileSystem
from quadmill.plans.concurrency import run_concurrently
from quadmill.plans.expressions import null_safe_isin
from quadmill.plans.joins import (
    null_safe_join,
    prefilter,
    salted_join,
    filtered_semi_join,
    filtered_anti_join,
)
from quadmill.plans.ranking import number_rows, rank_within_group
from quadmill.plans.staging import scratch_scope, get_shared_dir, stage
from quadmill.queries import places, reading, store, text_search
from quadmill.storage.postings_table import PostingsTable
from tests.support import document, documents, rows, table


def explain_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.fixture(scope="module")
def skewed(cramped):
    """Return left and right join inputs where two thirds of the left rows have a null join key."""
    left_df = stage(
        cramped.range(600).selectExpr(
            "id", "IF(id % 3 = 0, string(id % 50), NULL) AS key"
        )
    )
    return left_df, table(
        cramped,
        [(None, 1), (None, 2), ("3", 3), ("absent", 4)],
        "key string, value int",
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    assert rows(salted_join(*skewed, ["key"], how)) == rows(
        null_safe_join(*skewed, ["key"], how)
    )


def test_salting_distributes_hot_key_across_all_partitions(skewed):
    hot_key_df = salted_join(*skewed, ["key"]).where("key IS NULL")
    partition_sizes = [
        count for _, count in hot_key_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 3 and max(partition_sizes) < 0.6 * sum(
        partition_sizes
    )


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    filtered_df = prefilter(spark.range(200_000), spark.range(0, 200_000, 2), ["id"])
    assert filtered_df.where("id % 2 = 0").count() == 100_000
    assert filtered_df.where("id % 2 = 1").count() < 10


def test_filtered_semi_and_anti_joins_match_null_safe_joins(skewed):
    assert rows(filtered_semi_join(*skewed, ["key"])) == rows(
        null_safe_join(*skewed, ["key"], "semi")
    )
    assert rows(filtered_anti_join(*skewed, ["key"])) == rows(
        null_safe_join(*skewed, ["key"], "anti")
    )


def test_ranking_spans_partitions_and_respects_group_limits(cramped):
    limits = {"all": None, "zero": 0, "three": 3}
    data = [
        (group, limit, n * 37 % 101)
        for group, limit in limits.items()
        for n in range(101)
    ]
    df = table(cramped, data, "group string, cap int, value int")
    ranked_df = rank_within_group(df, "group", desc("value"), ["value"], "cap")
    expected = [
        (group, rank, 101 - rank)
        for group, limit in limits.items()
        for rank in range(1, (limit or 101) + 1)
    ]
    assert rows(ranked_df, "group", "rank", "value") == sorted(expected)


def test_number_rows_handles_multiple_files_per_task(cramped, tmp_path):
    cramped.range(200).orderBy(desc("id")).write.option(
        "maxRecordsPerFile", 30
    ).parquet(f"{tmp_path}/sorted")
    assert rows(number_rows(cramped.read.parquet(f"{tmp_path}/sorted"), "n")) == [
        (n, 200 - n) for n in range(200)
    ]


def test_null_safe_isin_treats_values_as_literals(spark):
    values = ["it's", "back\\slash", "${env:HOME}", "", None]
    df = table(spark, [(value,) for value in [*values, "other"]], "text string")
    assert rows(df.where(~null_safe_isin("text", values))) == [("other",)]
    assert (
        df.where(~null_safe_isin("text", [])).count()
        == df.where(~null_safe_isin("text", ["x"])).count()
        == 6
    )


def test_cluster_requires_shared_directory():
    def make_mock_session(conf: dict):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_dir(make_mock_session({"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError):
        get_shared_dir(make_mock_session({}))


def test_scratch_scope_deletes_only_files_staged_in_scope(spark):
    unscoped_file = stage(spark.range(1)).inputFiles()[0]
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(
            spark, [lambda: stage(spark.range(1)).inputFiles()[0]]
        )
    assert FileSystem(spark).exists(unscoped_file) and not FileSystem(spark).exists(
        scoped_file
    )


def test_counters_use_one_column_pruned_scan_and_one_shuffle(spark, small_dir):
    plan = explain_plan(store.cardinalities(spark, small_dir))
    assert (
        len(re.findall(r"\d\) Exchange", plan))
        == len(re.findall(r"\d\) Scan", plan))
        == 1
    )
    assert "ReadSchema: struct<p:string," in plan and "load_no" not in plan


def test_line_parsing_evaluates_regex_once_without_python_udfs(spark, small_dir):
    plan = explain_plan(reading.read_nquads(spark, small_dir))
    assert plan.count("regexp_replace(line_text") == 1
    assert not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize(
    "job", [store.match_quad_patterns, places.search_radius, text_search.search_phrase]
)
def test_requests_use_equi_joins_without_python_udfs(spark, small_dir, job):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|Arrow|Pandas",
        explain_plan(job(spark, small_dir)),
    )


def test_stored_postings_search_pushes_down_term_filters(spark, tmp_path):
    postings = PostingsTable(spark, str(tmp_path))
    postings.rebuild(documents(spark, [document("a", [("name", "red widget")])]))
    terms_df = table(
        spark, [("name", "red"), ("name", "blue")], "property string, token string"
    )
    plan = explain_plan(postings.frequencies(terms_df))
    assert "In(token, [blue,red])" in plan and "EqualTo(property,name)" in plan
    assert "positions" not in plan
