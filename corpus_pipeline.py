"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output documents and the corpus directory. All stages but the last
return documents; the last returns sequence segments with their token ids.

Null, empty and short texts are dropped by the quality stage. Identical rows are kept or dropped together, duplicates
with different ids keep the smallest id, and extra columns pass through the filters unchanged regardless of their
names. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from quadmill.llm import queries
from quadmill.llm.columns import nest_documents
from quadmill.llm.decontamination import decontaminate
from quadmill.llm.near_duplicates import drop_near_duplicates
from quadmill.plans.sizing import ensure_parallelism
from quadmill.plans.staging import new_scratch_path, scratch_scope, write_table
from quadmill.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return (
        queries.with_toxicity(nest_documents(docs), sf_dir)
        .where("predicted = 0")
        .select("document.*")
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return (
        queries.with_quality(nest_documents(docs), sf_dir)
        .where("kept")
        .select("document.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return drop_near_duplicates(ensure_parallelism(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return decontaminate(
        ensure_parallelism(docs), queries.read_benchmark(spark, sf_dir)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared scratch directory.

    If ``output`` is given, the final result is written to that new directory instead.
    """
    docs = queries.read_documents(spark, sf_dir)
    paths = [new_scratch_path(spark, name) for name, _ in STAGES]
    for (_, stage_fn), path in zip(STAGES, [*paths[:-1], output or paths[-1]]):
        with scratch_scope(spark):
            docs = write_table(stage_fn(spark, docs, sf_dir), path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "data", help="folder of the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the pieces of the sequences")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data, arguments.output)
