"""Group near-duplicate documents using an LSH forest over MinHash signatures (Bawa et al., 2005).

Each tree sorts the documents by a different slice of the signature digits. Documents that share the first `MIN_DEPTH`
digits form a region (an LSH bucket). Within a region the depth is adaptive: each document is paired with the neighbour
that shares its longest prefix, however large the region is. Candidate pairs are verified on the full shingle sets.

This first pass finds nearly all links with a few comparisons per document. Regions that still contain several groups
are then resolved exactly, so a similar pair is missed only if it shares no region. With 32 trees, the probability of
that is 5 in a million at a Jaccard similarity of 0.75, and 5 in a hundred million at 0.8.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    expr,
    first,
    least,
    posexplode,
    rank,
    size,
    sort_array,
    struct,
    when,
)

from quadmill.llm.batches import (
    RaggedArray,
    map_text_batches,
    mix_hash64,
    run_start_mask,
    shingles,
    hash_whitespace_tokens,
    struct_array,
)
from quadmill.llm.columns import exclude_documents
from quadmill.llm.components import find_connected_components
from quadmill.plans.joins import SkewedTable, null_safe_join, filtered_semi_join
from quadmill.plans.staging import stage, stage_with_count

# A digit is 16 bits of a MinHash value, so one 64-bit signature word identifies a region.
MIN_DEPTH = 4
# Number of candidates of each kind (prefix neighbour, smallest id in region) per document before the exact pass.
FIRST_PARTNERS = 2
# Each row joins to every other row with the same shingle, which costs far more per row than an ordinary join.
_HEAVY_ROWS_PER_TASK = 5000
_SET_KEY = ["n_shingles", "checksum", "parity"]


def near_duplicate_groups(
    docs: DataFrame, percent: int = 75, width: int = 5, trees: int = 32
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Text is split on ASCII whitespace, with A to Z lowercased, and represented as a set of ``width``-word shingles; a
    shorter text is a single shingle. Two documents are linked if their Jaccard similarity is at least ``percent``
    percent. ``component_id`` is the smallest id in the connected component, and that document is the one kept.

    Rows with null text, no words or a null id are never linked and are always kept. Rows that share an id are treated
    as one document with the union of their links. Other columns are ignored. Identical shingle sets are deduplicated
    before the forest is built.
    """
    docs = docs.select("doc_id", "text")
    schema = (
        "n_shingles bigint, checksum bigint, parity bigint, signature array<bigint>"
    )
    sketch = map_text_batches(partial(_compute_signatures, width, trees), schema)
    sketches = stage(
        docs.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")
    )
    distinct_sketches = (
        sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(*_SET_KEY)
        .agg(
            F.min("doc_id").cast("bigint").alias("node"),
            first("signature").alias("signature"),
        )
    )
    regions = stage(_build_lsh_forest(distinct_sketches, trees))

    shingle_set = map_text_batches(
        lambda texts: _shingle_sets(texts, width).to_arrow(), "array<bigint>"
    )
    candidate_docs = filtered_semi_join(
        docs.withColumnRenamed("doc_id", "node"), regions, ["node"]
    )
    shingle_sets = stage(candidate_docs.select("node", shingle_set.alias("shingles")))

    roots = find_connected_components(
        _verify_pairs(_initial_candidate_pairs(regions), shingle_sets, percent)
    )
    extra_edges, n_extra_edges = stage_with_count(
        _verify_pairs(
            _remaining_candidate_pairs(regions, roots, shingle_sets, percent),
            shingle_sets,
            percent,
        )
    )
    if n_extra_edges:
        roots = find_connected_components(roots.union(extra_edges))

    groups = _with_group(distinct_sketches.drop("signature"), roots).drop("node")
    component_id = when(col("doc_id").isNotNull(), coalesce("group", "doc_id"))
    return null_safe_join(sketches.drop("signature"), groups, _SET_KEY, "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate ``docs``, keeping the document with the smallest id in each group from `near_duplicate_groups`."""
    return exclude_documents(
        docs,
        stage(
            near_duplicate_groups(docs, **options).where("NOT kept").select("doc_id")
        ),
    )


def _shingle_sets(texts: pa.StringArray, width: int) -> RaggedArray:
    return shingles(hash_whitespace_tokens(texts), width).distinct()


def _compute_signatures(
    width: int, trees: int, texts: pa.StringArray
) -> pa.StructArray:
    """Return the size, 128-bit fingerprint and MinHash signature (one 64-bit word per tree) of each shingle set."""
    shingle_sets = _shingle_sets(texts, width)
    hashes32 = (shingle_sets.values >> np.uint64(32)).astype(np.uint32)
    seeds = (
        mix_hash64(np.arange(trees * MIN_DEPTH, dtype=np.uint64))
        .view(np.uint32)
        .reshape(-1, 2)
    )
    min_hashes = np.empty((len(texts), len(seeds)), np.uint64)
    for digit, (mask, multiplier) in enumerate(seeds):
        min_hashes[:, digit] = RaggedArray(
            (hashes32 ^ mask) * (multiplier | 1), shingle_sets.offsets
        ).reduce(np.minimum)
    signature_words = mix_hash64(min_hashes).astype(np.uint16).view(np.int64).ravel()
    return struct_array(
        n_shingles=shingle_sets.sizes(),
        checksum=shingle_sets.reduce(np.add).view(np.int64),
        parity=RaggedArray(mix_hash64(shingle_sets.values), shingle_sets.offsets)
        .reduce(np.bitwise_xor)
        .view(np.int64),
        signature=RaggedArray(
            signature_words, trees * np.arange(len(texts) + 1)
        ).to_arrow(),
    )


def _build_lsh_forest(distinct_sketches: DataFrame, trees: int) -> DataFrame:
    """Return one row per tree and document whose region may contain other documents.

    Tree t reads the signature starting at word t and wraps around. Words from different trees collide only by chance,
    so a single sort orders all trees, and range partitioning splits a skewed region across as many tasks as needed.
    """
    labels = distinct_sketches.select(
        "node", "signature", posexplode("signature").alias("tree", "region")
    ).select("region", expr(f"signature[(tree + 1) % {trees}]").alias("deeper"), "node")
    sorted_labels = labels.repartitionByRange(*labels.columns).sortWithinPartitions(
        *labels.columns
    )
    return sorted_labels.mapInArrow(
        _find_prefix_neighbours,
        "region bigint, node bigint, neighbour bigint, depth bigint, eldest bigint",
    )


def _find_prefix_neighbours(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each row, find the adjacent ``neighbour`` with the longer common prefix.

    ``depth`` is the length of that prefix, and ``eldest`` is the region's smallest id within the batch.
    """
    for batch in batches:
        region, next_word, node = (np.asarray(column) for column in batch.columns)
        is_region_start = run_start_mask(region)
        digit_matches = (next_word[1:] ^ next_word[:-1]).view(np.uint16).reshape(
            -1, MIN_DEPTH
        )[:, ::-1] == 0
        prefix_lengths = np.pad(
            np.where(
                is_region_start[1:],
                0,
                MIN_DEPTH + digit_matches.cumprod(axis=1).sum(axis=1),
            ),
            1,
        )
        depth = np.maximum(prefix_lengths[:-1], prefix_lengths[1:])
        neighbour = np.where(
            prefix_lengths[:-1] >= prefix_lengths[1:],
            np.roll(node, 1),
            np.roll(node, -1),
        )
        min_node = np.minimum.reduceat(node, np.flatnonzero(is_region_start))[
            np.cumsum(is_region_start) - 1
        ]
        keep_mask = depth > 0
        # Always keep the first and last rows, because their regions may continue in another batch.
        keep_mask[[0, -1]] = True
        columns = {
            "region": region,
            "node": node,
            "neighbour": neighbour,
            "depth": depth,
            "eldest": min_node,
        }
        yield pa.record_batch(
            {name: values[keep_mask] for name, values in columns.items()}
        )


def _initial_candidate_pairs(regions: DataFrame) -> DataFrame:
    """Pair each document with its longest-prefix neighbours and, to connect large clusters, its regions' smallest ids."""
    ranked_neighbours = array_distinct(
        sort_array(collect_set(struct("depth", "neighbour")), asc=False)["neighbour"]
    )
    top_candidates = [
        F.slice(node_ids, 1, FIRST_PARTNERS)
        for node_ids in (ranked_neighbours, sort_array(collect_set("eldest")))
    ]
    candidates = (
        regions.where("depth > 0")
        .groupBy("node")
        .agg(concat(*top_candidates).alias("partners"))
    )
    return candidates.select("node", explode("partners").alias("other"))


def _verify_pairs(pairs: DataFrame, shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return the (``node``, ``other``) pairs whose full shingle sets meet the Jaccard threshold."""
    pairs = pairs.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    ).where("node != other")
    # Join on the smaller id first: many pairs share it, so its repeated set compresses well in the second shuffle.
    with_other_shingles = null_safe_join(
        pairs.distinct(), shingle_sets.toDF("other", "theirs"), ["other"]
    )
    overlap = size(array_intersect("shingles", "theirs"))
    is_similar = _meets_jaccard_threshold(
        overlap, size("shingles") + size("theirs"), percent
    )
    return (
        null_safe_join(with_other_shingles, shingle_sets, ["node"])
        .where(is_similar)
        .select("node", "other")
    )


def _meets_jaccard_threshold(overlap: Column, size_sum: Column, percent: int) -> Column:
    return (100 + percent) * overlap.cast("bigint") >= percent * size_sum.cast("bigint")


def _with_group(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        nodes.join(roots, "node", "left")
        .withColumn("group", coalesce("root", "node"))
        .drop("root")
    )


def _filter_cross_group_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key occurs in more than one group, and add the key's ``frequency``."""
    key_stats = rows.groupBy(key).agg(
        (F.min("group") < F.max("group")).alias("mixed"), count("*").alias("frequency")
    )
    return null_safe_join(rows, key_stats.where("mixed").drop("mixed"), [key])


def _remaining_candidate_pairs(
    regions: DataFrame, roots: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return the cross-group pairs from multi-group regions that prefix and positional filtering cannot rule out.

    Such a pair can only share shingles that occur in more than one group. With those sorted by ascending frequency, the
    overlap of a pair whose first common shingle is s is at most the number of shingles remaining in either set from s
    onwards (Xiao et al., 2008). Documents are therefore joined only on their rarest shingles, which prunes both large
    clusters that share only boilerplate and copies that have diverged too far.
    """
    members = _filter_cross_group_keys(
        _with_group(regions.select("region", "node"), roots), "region"
    )
    occurrences = shingle_sets.join(
        stage(members.select("node", "group").distinct()), "node"
    ).select(
        "node",
        "group",
        size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    n_remaining = rank().over(
        Window.partitionBy("node").orderBy(desc("frequency"), desc("shingle"))
    )
    ranked = (
        _filter_cross_group_keys(occurrences, "shingle")
        .withColumn("left", n_remaining)
        .drop("frequency")
    )
    prefix_shingles = stage(
        ranked.where(
            100 * col("left").cast("bigint") >= percent * col("size").cast("bigint")
        )
    )

    shingle_stats = (
        prefix_shingles.groupBy("shingle", "group")
        .agg(count("*").alias("members"), F.min("size").alias("size"))
        .groupBy("shingle")
        .agg(
            F.max(struct("members", "group"))["group"].alias("largest"),
            F.min("size").alias("least_size"),
        )
    )
    can_meet_threshold = _meets_jaccard_threshold(
        col("left"), col("size") + col("least_size"), percent
    )
    candidates = stage(
        null_safe_join(prefix_shingles, shingle_stats, ["shingle"]).where(
            can_meet_threshold
        )
    )
    # Every cross-group pair has a member outside the largest group, so that group need not be joined to itself.
    outside_largest_group = candidates.where("group != largest").selectExpr(
        "shingle",
        "node AS other",
        "group AS other_group",
        "size AS other_size",
        "left AS other_left",
    )
    passes_positional_filter = _meets_jaccard_threshold(
        least("left", "other_left"), col("size") + col("other_size"), percent
    )
    pairs = SkewedTable(candidates, ["shingle"], _HEAVY_ROWS_PER_TASK).join(
        outside_largest_group
    )
    return pairs.where(
        (col("group") != col("other_group")) & passes_positional_filter
    ).select("node", "other")
