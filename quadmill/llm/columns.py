"""Column expressions and DataFrame transformations shared by several operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    regexp_extract_all,
    transform,
    translate,
    xxhash64,
)

from quadmill.plans.joins import filtered_anti_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def matches(text: Column, pattern: str) -> Column:
    """Return all matches of ``pattern`` in ``text``, treating null as an empty string."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it for each use in a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, replacing columns of the same name.

    The struct is computed once per row, even if a later filter reads it, because Spark does not push such filters down
    through a generator.
    """
    fields = inline(array(struct))
    return df.drop(*df.select(fields).columns).select("*", fields)


def nest_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and the full row as a ``document`` struct, so later steps cannot overwrite its columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``excluded``. Very few of the retained rows are shuffled."""
    return filtered_anti_join(
        nest_documents(docs).drop("text"), excluded, ["doc_id"]
    ).select("document.*")


def in_fold(key: str, num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``key`` as a string, modulo ``num_folds``, equals ``fold``. Null keys are in no fold."""
    return (crc32(col(key).cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return the ``text`` and ``label`` of up to ``max_rows`` labelled documents, sampled by lowest id hash.

    Null labels are ignored, and a document with several labels gets the highest. Only ids are shuffled: the sampled
    ids are broadcast and joined to the texts.
    """
    sampled_labels = (
        labels.where(col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("text", "label")
    )
