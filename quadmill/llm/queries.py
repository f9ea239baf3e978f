"""Predefined jobs with production settings for a corpus stored as Parquet tables in one directory.

Each job takes a SparkSession and the data directory. Steps meant for chaining in a pipeline take a documents DataFrame.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    count,
    crc32,
    get,
    lit,
    sort_array,
    struct,
)

from quadmill.llm.columns import in_fold
from quadmill.llm.decontamination import find_leaks, split_last_sentence
from quadmill.llm.language_model import PartialMatchModel, UnigramModel
from quadmill.llm.licenses import scan_licenses
from quadmill.llm.near_duplicates import near_duplicate_groups
from quadmill.llm.packing import SequencePacker
from quadmill.llm.quality import fit_quality
from quadmill.llm.tables import read_corpus_table
from quadmill.llm.tokens import BytePairEncoder
from quadmill.llm.toxicity import fit_toxicity
from quadmill.llm.url_rules import RULE_SCHEMA, apply_url_rules
from quadmill.llm.warc import parse_page_id, read_records, write_archives
from quadmill.plans.sizing import ensure_parallelism
from quadmill.plans.staging import new_scratch_path, create_local_df

TOKENIZER_FILE = "byte_bpe_50k.json"
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
# (number of folds, index of the fold held out from training)
TOXICITY_HOLDOUT = 4, 2
LANGUAGE_MODEL_HOLDOUT = 5, 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_last_sentence(read_corpus_table(spark, data_dir, "benchmark"))


def with_toxicity(docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents outside the holdout fold, then classify all documents."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels").where(
        ~in_fold("doc_id", *TOXICITY_HOLDOUT)
    )
    return fit_toxicity(docs, labels.selectExpr("doc_id", "toxic AS label")).classify(
        ensure_parallelism(docs)
    )


def with_quality(docs: DataFrame, data_dir: str) -> DataFrame:
    """Score document quality, using the documents labelled as high quality as the trusted set."""
    trusted = read_corpus_table(docs.sparkSession, data_dir, "labels").where(
        "quality = 1"
    )
    return fit_quality(ensure_parallelism(docs), trusted).judge(
        ensure_parallelism(docs)
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 1024-token sequences, with a checksum per segment. Defaults to ``$TOKENIZER_DIR``."""
    tokenizer_json = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    ).read_text(encoding="utf-8")
    packer = SequencePacker(BytePairEncoder(tokenizer_json))
    checksum = crc32(packer.widen(col("packed_ids"))).alias("ids_crc32")
    return packer.pieces(ensure_parallelism(docs)).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
        "packed_ids",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability. A quarter of the documents are held out for evaluation."""
    held_out = in_fold("doc_id", *TOXICITY_HOLDOUT).alias("held_out")
    return with_toxicity(read_documents(spark, data_dir), data_dir).select(
        "doc_id", held_out, "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the length, repetition and quality filters."""
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored_df = with_quality(read_documents(spark, data_dir), data_dir)
    return scored_df.select("doc_id", *stat_columns, "base_failed", "kept", "log_ratio")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the crawl rules allow or block each page."""
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"),
        create_local_df(spark, URL_RULES, RULE_SCHEMA),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    return pack_documents(read_documents(spark, data_dir)).drop("packed_ids")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence, the position of the match, and all detected licences."""
    best_match = get("findings", 0)
    return scan_licenses(ensure_parallelism(read_documents(spark, data_dir))).select(
        "doc_id",
        "license",
        "dice",
        best_match["first_word"].alias("first_word"),
        best_match["n_words"].alias("n_words"),
        array_join(sort_array(array_distinct("findings.license")), " ").alias(
            "all_licenses"
        ),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of leaked benchmark items and metrics for the best match."""
    docs = read_documents(spark, data_dir)
    match_metrics = struct(
        "overlap", "question_overlap", "answer_overlap", "score", "item_id"
    )
    leaks_df = (
        find_leaks(ensure_parallelism(docs), read_benchmark(spark, data_dir))
        .groupBy("doc_id")
        .agg(count("*").alias("n_items"), F.max(match_metrics).alias("clearest"))
    )
    return (
        docs.select("doc_id")
        .join(leaks_df, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "clearest.*",
        )
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the unigram and partial-match models. A fifth is held out."""
    docs = ensure_parallelism(read_documents(spark, data_dir))
    held_out = in_fold("doc_id", *LANGUAGE_MODEL_HOLDOUT)
    unigram_model = UnigramModel.fit(docs.where(~held_out))
    baseline_df = unigram_model.score(docs).withColumnRenamed("score", "base_score")
    return baseline_df.join(
        PartialMatchModel.fit(docs.where(~held_out)).score(docs), "doc_id"
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(unigram_model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the cluster's representative."""
    return near_duplicate_groups(ensure_parallelism(read_documents(spark, data_dir)))


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, then read back and return the record metadata."""
    output_dir = output or new_scratch_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), f"{output_dir}/warc")
    return read_records(
        spark, f"{output_dir}/warc", f"{output_dir}/quarantine", with_payloads=False
    ).select(
        parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
    )
