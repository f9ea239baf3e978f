"""Statement store queries: filters, indexes, counters, lookups and exports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quadmill.operators import counters, dictionary, patterns, statements
from quadmill.operators.indexes import (
    GRAPH_INDEXES,
    TRIPLE_INDEXES,
    DeduplicateFn,
    in_index_order,
)
from quadmill.plans.concurrency import run_concurrently
from quadmill.plans.joins import union_all
from quadmill.plans.partitioning import partition_by_key, create_small_split_session
from quadmill.plans.ranking import number_rows
from quadmill.plans.sizing import is_small
from quadmill.plans.staging import stage, write_table
from quadmill.queries.common import GRAPH_NS, resolve_output_dir, read_quads, terms
from quadmill.schemas import COUNTER_KEY, STATEMENT_COLUMNS
from quadmill.sources.tables import read_table
from quadmill.storage.counter_table import CounterTable
from quadmill.storage.exports import write_nquads
from quadmill.storage.layers import Batch
from quadmill.storage.quad_store import QuadStore

TEXT_PROPERTIES = tuple(terms("name", "label", "altName", "description"))
RETIRED_GRAPHS = (GRAPH_NS + "staging", GRAPH_NS + "filings/2019")


def filter_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statements whose object is a literal of any datatype or language."""
    return statements.literals(read_quads(spark, data_dir)).select(*STATEMENT_COLUMNS)


def filter_properties(
    spark: SparkSession, data_dir: str, properties: Sequence[str] = TEXT_PROPERTIES
) -> DataFrame:
    """Return the literal statements for the given predicates."""
    return statements.literals(read_quads(spark, data_dir), properties).select(
        *STATEMENT_COLUMNS
    )


def filter_named_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statements in named graphs, excluding the default graph."""
    return statements.in_named_graphs(read_quads(spark, data_dir)).select(
        *STATEMENT_COLUMNS
    )


def key_by_subject(
    spark: SparkSession, data_dir: str, properties: Sequence[str] = ()
) -> DataFrame:
    """Convert each literal into an entry for its subject's search document."""
    return statements.extract_literal_entries(read_quads(spark, data_dir), properties)


def distinct_quads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated statements."""
    return statements.distinct_statements(read_quads(spark, data_dir))


def format_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each statement's terms in N-Triples syntax."""
    return statements.format_statements(read_quads(spark, data_dir))


def export_nquads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the store as N-Quads files, and return their lines."""
    return write_nquads(
        read_quads(spark, data_dir), f"{resolve_output_dir(spark, output)}/nquads"
    )


def write_triple_indexes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the subject, predicate and object indexes, and return each statement's position in all three."""
    return _write_indexes_with_positions(spark, data_dir, output, TRIPLE_INDEXES)


def write_graph_indexes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the three named-graph indexes, and return each statement's position in all three."""
    return _write_indexes_with_positions(spark, data_dir, output, GRAPH_INDEXES)


def write_spoc(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write only the subject index, and return each statement's position in it."""
    return _write_indexes_with_positions(spark, data_dir, output, ["SPOC"])


def write_posc(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write only the predicate index, and return each statement's position in it."""
    return _write_indexes_with_positions(spark, data_dir, output, ["POSC"])


def write_ospc(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write only the object index, and return each statement's position in it."""
    return _write_indexes_with_positions(spark, data_dir, output, ["OSPC"])


def write_cspo(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write only the graph-subject index, and return each statement's position in it."""
    return _write_indexes_with_positions(spark, data_dir, output, ["CSPO"])


def write_cpos(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write only the graph-predicate index, and return each statement's position in it."""
    return _write_indexes_with_positions(spark, data_dir, output, ["CPOS"])


def write_cosp(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write only the graph-object index, and return each statement's position in it."""
    return _write_indexes_with_positions(spark, data_dir, output, ["COSP"])


def compact_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the deduplicated statements with their occurrence counts and load provenance."""
    compacted = statements.deduplicate_with_provenance(read_quads(spark, data_dir))
    return write_table(compacted, f"{resolve_output_dir(spark, output)}/statements")


def encode_terms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each statement as four binary term IDs, and write and return the term dictionary."""
    return _write_encoded(spark, data_dir, output)[1]


def decode_terms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Dictionary-encode the statements, then decode them using only the written IDs and dictionary."""
    return dictionary.decode_statements(*_write_encoded(spark, data_dir, output))


def count_by_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count statements per graph, including the default graph."""
    return counters.count_by(read_quads(spark, data_dir), "C")


def count_by_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count statements per predicate."""
    return counters.count_by(read_quads(spark, data_dir), "P")


def count_by_predicate_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count statements per predicate-object pair."""
    return counters.count_by(read_quads(spark, data_dir), "PO")


def cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count statements per graph, per predicate and per predicate-object pair."""
    return counters.count_statements(read_quads(spark, data_dir))


def merge_cardinalities(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch: Batch | None = None,
) -> DataFrame:
    """Merge the input counts into the stored counters once per ``batch`` (by default, derived from the input files)."""
    quads = read_quads(spark, data_dir)
    stored_counts = read_table(spark, data_dir, "stored_counts")
    counter_table = CounterTable(
        spark, resolve_output_dir(spark, output), seed=stored_counts, max_layers=1
    )
    counter_table.add(
        counters.count_statements(quads), batch or Batch.of_files(quads.inputFiles())
    )
    return counter_table.counters()


def repair_counters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recompute and write the counters, and return the incorrect stored counters with their corrections."""
    recomputed = counters.count_statements(
        statements.distinct_statements(read_quads(spark, data_dir))
    )
    corrected = write_table(recomputed, f"{resolve_output_dir(spark, output)}/counters")
    return counters.diff_counters(
        read_table(spark, data_dir, "stored_counts"), corrected
    ).selectExpr(
        *COUNTER_KEY,
        "n_before AS n_stored",
        "n_after AS n_true",
        "n_after - n_before AS correction",
    )


def drop_graphs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    graphs: Sequence[str] = RETIRED_GRAPHS,
) -> DataFrame:
    """Drop ``graphs`` from the existing store, or create the store without them; return the counters that decreased."""
    quads = read_quads(spark, data_dir)
    store = QuadStore(spark, resolve_output_dir(spark, output))
    if store.exists():
        counts_before = store.counters()
        store.drop_graphs(graphs)
        return counters.diff_counters(counts_before, store.counters())
    store.add(statements.outside_graphs(quads, graphs))
    removed_counts = counters.count_statements(
        statements.distinct_statements(quads.where(col("g").isin(*graphs)))
    )
    return counters.diff_counters_after_removal(store.counters(), removed_counts)


def match_quad_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected index, match count and distinct subject count for each pattern."""
    quads = statements.distinct_statements(read_quads(spark, data_dir))
    return patterns.count_matches(quads, read_table(spark, data_dir, "quad_patterns"))


def estimate_pattern_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pattern's cardinality as the tightest upper bound from the stored counters."""
    stored_counts = read_table(spark, data_dir, "stored_counts")
    return patterns.estimate_cardinalities(
        stored_counts, read_table(spark, data_dir, "quad_patterns")
    )


def _write_indexes_with_positions(
    spark: SparkSession, data_dir: str, output: str | None, indexes: Sequence[str]
) -> DataFrame:
    """Write the first index, build the others from it, and derive row positions from the written files.

    A shuffle into many partitions buffers each task's entire input, so large tables use a session with small input
    splits. In that case the returned DataFrame belongs to that session.
    """
    output_dir = resolve_output_dir(spark, output)
    if not is_small(read_quads(spark, data_dir)):
        spark = create_small_split_session(spark)

    def write_index(
        df: DataFrame, index: str, deduplicate: DeduplicateFn | None = None
    ) -> DataFrame:
        return write_table(
            in_index_order(df, index, collapse=deduplicate),
            f"{output_dir}/{index.lower()}",
        )

    first_table = write_index(
        read_quads(spark, data_dir).select(*STATEMENT_COLUMNS),
        indexes[0],
        statements.distinct_statements,
    )
    tables = [
        first_table,
        *run_concurrently(
            spark, [partial(write_index, first_table, index) for index in indexes[1:]]
        ),
    ]
    position_columns = [f"{index.lower()}_pos" for index in indexes]
    positions = union_all(map(number_rows, tables, position_columns))
    if len(indexes) == 1:
        return positions
    partitioned = partition_by_key(
        positions, STATEMENT_COLUMNS, len(indexes) * first_table.count()
    )
    return partitioned.groupBy(*STATEMENT_COLUMNS).agg(
        *(F.max(name).alias(name) for name in position_columns)
    )


def _write_encoded(
    spark: SparkSession, data_dir: str, output: str | None
) -> list[DataFrame]:
    output_dir = resolve_output_dir(spark, output)
    quads = stage(statements.distinct_statements(read_quads(spark, data_dir)))
    tables = {
        "statements": dictionary.encode_statements(quads),
        "terms": dictionary.build_dictionary(quads),
    }
    return run_concurrently(
        spark,
        [
            partial(write_table, df, f"{output_dir}/{name}")
            for name, df in tables.items()
        ],
    )
