"""Data profiling and quality checks for a table of statements.

Distinct counts use a two-stage aggregation that groups by the value first, which spreads a hot key across all tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    countDistinct,
    count_if,
    expr,
    sort_array,
    struct,
    when,
)

from quadmill.operators.statements import distinct_statements, distinct_triples
from quadmill.plans.expressions import hash_prefixed_keys
from quadmill.plans.joins import null_safe_join, salted_join, union_all
from quadmill.schemas import OBJECT_COLUMNS, PREDICATE_OBJECT_COLUMNS, TRIPLE_COLUMNS

# Regular expressions for the lexical forms of the datatypes that can be validated.
LEXICAL_FORMS = {
    "integer": r"[+-]?[0-9]++",
    "decimal": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)",
    "boolean": r"true|false|1|0",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}
_IS_LINK = "o_kind IN ('iri', 'bnode')"


def profile_graphs(statements: DataFrame) -> DataFrame:
    """Count each graph's statements, distinct terms, literals and triples ``shared`` with other graphs."""
    statements = distinct_statements(statements)
    graph_stats = statements.groupBy("g").agg(
        count("*").alias("statements"),
        countDistinct("s").alias("subjects"),
        countDistinct("p").alias("predicates"),
        countDistinct(struct(*OBJECT_COLUMNS)).alias("objects"),
        count_if(col("o_kind") == "literal").alias("literals"),
    )
    # Counting the triples that occur in only one graph avoids a join back to the statements.
    exclusive_counts = (
        statements.groupBy(*hash_prefixed_keys(*TRIPLE_COLUMNS))
        .agg(count("*").alias("graphs"), F.max("g").alias("g"))
        .where("graphs = 1")
        .groupBy("g")
        .agg(count("*").alias("exclusive"))
    )
    profile = null_safe_join(graph_stats, exclusive_counts, ["g"], "left")
    return profile.withColumn(
        "shared", expr("statements - coalesce(exclusive, 0)")
    ).drop("exclusive")


def profile_predicates(statements: DataFrame) -> DataFrame:
    """Count each predicate's triples, subjects and objects, and measure its skew by subject and by object."""
    triples = distinct_triples(statements)
    subject_stats = (
        triples.groupBy("p", "s")
        .count()
        .groupBy("p")
        .agg(
            F.sum("count").alias("triples"),
            count("*").alias("subjects"),
            count_if(col("count") > 1).alias("multi_valued"),
            F.max("count").alias("max_per_subject"),
        )
    )
    object_stats = (
        triples.groupBy(*PREDICATE_OBJECT_COLUMNS)
        .count()
        .groupBy("p")
        .agg(
            count("*").alias("objects"),
            F.min(struct(-col("count"), "o_value"))["o_value"].alias("top_value"),
            F.max("count").alias("top_count"),
        )
    )
    return subject_stats.join(object_stats, "p").select(
        "p",
        "triples",
        "subjects",
        "objects",
        "multi_valued",
        "max_per_subject",
        "top_value",
        "top_count",
    )


def compute_characteristic_sets(statements: DataFrame) -> DataFrame:
    """Count subjects and triples per characteristic set, a subject's predicates (Neumann and Moerkotte, 2011)."""
    return (
        distinct_triples(statements)
        .groupBy(*hash_prefixed_keys("s"))
        .agg(
            array_join(sort_array(collect_set("p")), " ").alias("predicate_set"),
            count("*").alias("triples"),
        )
        .groupBy("predicate_set")
        .agg(count("*").alias("subjects"), F.sum("triples").alias("triples"))
    )


def compute_join_cardinalities(statements: DataFrame) -> DataFrame:
    """Count the two-hop ``paths`` and distinct intermediate resources (``middles``) for each pair of predicates.

    Path counts are the product of a resource's in-degree and out-degree, so the paths are never materialised.
    """
    triples = distinct_triples(statements)
    in_degrees = (
        triples.where(_IS_LINK)
        .groupBy("o_value", "p")
        .count()
        .toDF("middle", "first_p", "arriving")
    )
    out_degrees = (
        triples.groupBy("s", "p").count().toDF("middle", "second_p", "leaving")
    )
    return (
        null_safe_join(in_degrees, out_degrees, ["middle"])
        .groupBy("first_p", "second_p")
        .agg(
            F.sum(expr("arriving * leaving")).alias("paths"),
            count("*").alias("middles"),
        )
    )


def find_dangling_links(statements: DataFrame) -> DataFrame:
    """Return each link ``target`` that is never a subject, with its link and source counts and minimum predicate."""
    links = statements.where(_IS_LINK)
    subjects = statements.selectExpr("s AS o_value", "true AS described")
    resources = union_all([links.selectExpr("o_value", "false AS described"), subjects])
    dangling_targets = (
        resources.groupBy("o_value")
        .agg(F.max("described").alias("described"))
        .where("NOT described")
    )
    return (
        salted_join(
            distinct_statements(links),
            dangling_targets.select("o_value"),
            ["o_value"],
            "semi",
        )
        .groupBy(col("o_value").alias("target"))
        .agg(
            count("*").alias("links"),
            countDistinct("s").alias("sources"),
            F.min("p").alias("first_predicate"),
        )
    )


def is_full_match(value: Column, pattern: str) -> Column:
    return value.rlike(rf"\A(?:{pattern})\z")


def validate_literals(statements: DataFrame, datatypes: Mapping[str, str]) -> DataFrame:
    """Return the distinct literal statements of ``datatypes`` (mapped to `LEXICAL_FORMS` keys) with a ``valid`` flag."""
    value = col("o_value")

    def matches_lexical_form(form: str) -> Column:
        well_formed = is_full_match(value, LEXICAL_FORMS[form])
        return (
            well_formed & value.try_cast("date").isNotNull()
            if form == "date"
            else well_formed
        )

    typed_literals = statements.where(
        (col("o_kind") == "literal") & col("o_datatype").isin(*datatypes)
    )
    is_valid = coalesce(
        *(
            when(col("o_datatype") == datatype, matches_lexical_form(form))
            for datatype, form in datatypes.items()
        )
    )
    return distinct_statements(typed_literals).withColumn("valid", is_valid)


def summarise_validation(validated_literals: DataFrame) -> DataFrame:
    """Summarise `validate_literals` by predicate and datatype: total and invalid counts and minimum invalid value."""
    invalid_value = when(~col("valid"), col("o_value"))
    return validated_literals.groupBy("p", "o_datatype").agg(
        count("*").alias("statements"),
        count(invalid_value).alias("invalid"),
        F.min(invalid_value).alias("first_invalid"),
    )
