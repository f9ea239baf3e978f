"""Profiles, quality checks, estimates and reports over the statement store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, explode

from quadmill.operators import profiles, sketches
from quadmill.operators.entities import Attribute, follow_path, pivot_subjects
from quadmill.operators.indexes import TRIPLE_INDEXES
from quadmill.plans.joins import salted_join
from quadmill.plans.staging import stage, write_table
from quadmill.queries.common import (
    DATATYPE_NS,
    VOCABULARY_NS,
    resolve_output_dir,
    read_quads,
    terms,
)
from quadmill.sources.tables import read_table


def graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each graph's size, distinct term counts and overlap with other graphs."""
    return profiles.profile_graphs(read_quads(spark, data_dir))


def predicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the cardinality and skew of each predicate's subjects and objects."""
    return profiles.profile_predicates(read_quads(spark, data_dir))


def characteristic_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the implicit schema by grouping subjects by their predicate set."""
    return profiles.compute_characteristic_sets(read_quads(spark, data_dir))


def join_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the two-hop paths for each pair of predicates."""
    return profiles.compute_join_cardinalities(read_quads(spark, data_dir))


def dangling_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resources that are referenced as objects but never appear as subjects."""
    return profiles.find_dangling_links(read_quads(spark, data_dir))


def check_typed_literals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine literals that are invalid for their datatype, and count them per predicate and datatype."""
    datatypes = {DATATYPE_NS + form: form for form in profiles.LEXICAL_FORMS}
    validated = stage(
        profiles.validate_literals(read_quads(spark, data_dir), datatypes)
    )
    write_table(
        validated.where("NOT valid").drop("valid"),
        f"{resolve_output_dir(spark, output)}/quarantine",
    )
    return profiles.summarise_validation(validated)


def entity_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Pivot registered organisations into a typed table and write it."""
    attributes = {
        "reg_no": Attribute(VOCABULARY_NS + "regNo"),
        "name": Attribute(VOCABULARY_NS + "name"),
        "status": Attribute(VOCABULARY_NS + "status"),
        "staff": Attribute(
            VOCABULARY_NS + "staff",
            F.max,
            pattern="[+-]?[0-9]{1,18}",
            sql_type="bigint",
        ),
        "activity": Attribute(VOCABULARY_NS + "activity", kind="iri"),
        "names": Attribute(VOCABULARY_NS + "name", count),
    }
    organisations = pivot_subjects(read_quads(spark, data_dir), attributes).where(
        "reg_no IS NOT NULL"
    )
    return write_table(
        organisations, f"{resolve_output_dir(spark, output)}/organisations"
    )


def revenue_by_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filing count and exact total revenue by year and filer's town."""
    quads = read_quads(spark, data_dir)
    amount_pattern = r"[+-]?[0-9]{1,15}(\.[0-9]{1,2})?"
    attributes = {
        "years": Attribute(
            VOCABULARY_NS + "year", collect_set, pattern="[0-9]{4}", sql_type="int"
        ),
        "revenue": Attribute(
            VOCABULARY_NS + "revenue",
            F.max,
            pattern=amount_pattern,
            sql_type="decimal(28, 2)",
        ),
    }
    filings = pivot_subjects(quads, attributes).where("revenue IS NOT NULL")
    towns = follow_path(quads, terms("filer", "address", "town")).toDF("uri", "town")
    return (
        salted_join(towns, filings, ["uri"])
        .withColumn("filing_year", explode("years"))
        .groupBy("town", "filing_year")
        .agg(count("*").alias("filings"), F.sum("revenue").alias("revenue"))
    )


def approx_predicate_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a sketch per load and predicate, and merge them to estimate distinct subjects and objects per predicate."""
    load_sketches = sketches.build_predicate_sketches(read_quads(spark, data_dir))
    return sketches.merge_predicate_sketches(
        write_table(load_sketches, f"{resolve_output_dir(spark, output)}/sketches")
    )


def approx_heavy_pairs(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find heavy hitters (predicate-object pairs in at least ``share`` of all rows) without counting every pair."""
    return sketches.find_heavy_hitters(
        read_quads(spark, data_dir), share
    ).withColumnRenamed("n", "estimate")


def approx_pair_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a fixed-size sketch, and use it to estimate the frequency of each pattern's predicate-object pair."""
    sketch = write_table(
        sketches.build_pair_sketch(read_quads(spark, data_dir)),
        f"{resolve_output_dir(spark, output)}/sketch",
    )
    pair_patterns = read_table(spark, data_dir, "quad_patterns").where(
        "p IS NOT NULL AND o_value IS NOT NULL"
    )
    return sketches.estimate_pair_counts(sketch, pair_patterns).select(
        "pattern_id", "estimate"
    )


def approx_index_splits(
    spark: SparkSession, data_dir: str, ranges: int = 16
) -> DataFrame:
    """Return the split points that divide each of the three triple indexes into ``ranges`` roughly equal partitions."""
    return sketches.compute_index_splits(
        read_quads(spark, data_dir), TRIPLE_INDEXES, ranges
    )
