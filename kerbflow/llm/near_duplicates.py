"""Near-duplicate detection with bottom-k MinHash sketches.

1. Sketch every text with a single hash function and collapse identical texts into one graph node.
2. Build an inverted index on the sketch values. Similar sketches share many posting lists, so each can skip
   its longest lists and still co-occur with its matches in a shorter one (prefix filtering). This filters out
   common phrases. Shingles of under five words recur by chance, so their keys also include the preceding values.
3. Combine posting lists with the same minimum node into a candidate group (`family`), then merge that group
   into the node's lowest-numbered group so that each text is shuffled to few tasks. A task counts sketch
   overlaps within a group, estimates Jaccard similarity from the union sketches, verifies candidate pairs on
   their full shingle sets, and emits only the edges needed to connect them.
4. Split groups too large for one task into overlapping blocks, which connects near duplicates in linear time.
   If a group still has several components, prune members with too many unique shingles. This filters out
   texts that only share a long passage.
5. Compare the remaining members outside the group's largest component with all other members, block by block,
   so that no edge is missed. Only this step is superlinear in the group size.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm import batches
from kerbflow.llm.columns import fingerprint
from kerbflow.llm.corpus import (
    first_key,
    filter_by_keys,
    select_texts_by_key,
    join_annotations,
)
from kerbflow.llm.sketches import (
    Shingles,
    SimilarityConfig,
    verify_candidate_pairs,
    estimate_similarities,
    build_posting_keys,
)
from kerbflow.operators.components import with_component
from kerbflow.operators.lookups import lookup_join
from kerbflow.sizing import shuffle_partitions
from kerbflow.storage.scratch import leaves_only_result, materialize

TEXTS_PER_BLOCK = 512

# Overlapping blocks only need to establish connectivity, so they are smaller than all-pairs blocks by this factor.
_OVERLAPPING_BLOCK_DIVISOR = 8
# A text occupies one extra slot in its block per this many shingles.
_SHINGLES_PER_SLOT = 500


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    Each connected component of similar texts is identified by its smallest id (nulls last). That row and any
    duplicates of the row are marked as kept. A text without words has no edges and is always kept.
    `block_texts` is the approximate number of texts per block and only affects how work is partitioned.
    """
    groups = _near_groups(select_texts_by_key(docs), similarity, block_texts)
    is_kept = (F.col("key") == F.col("keeper")).alias("kept")
    return groups.select(
        "key.doc_id",
        "n_shingles",
        F.col("keeper.doc_id").alias("component_id"),
        is_kept,
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Return exactly one row per connected component, preserving the input columns."""
    groups = _near_groups(select_texts_by_key(docs), similarity, block_texts)
    return filter_by_keys(docs, groups.filter(F.col("key") == F.col("keeper")))


@leaves_only_result
def _near_groups(
    texts: DataFrame, similarity: SimilarityConfig, block_texts: int
) -> DataFrame:
    sketches = materialize(
        texts.withColumn("content", fingerprint(F.col("text"))).mapInArrow(
            partial(_compute_sketches, similarity=similarity),
            "key struct<doc_id:long,version:long>, content binary, n_shingles long, lists array<long>",
        )
    )
    distinct = sketches.filter(F.col("n_shingles") > 0).groupBy("content", "n_shingles")
    distinct = distinct.agg(
        first_key().alias("key"),
        F.count("*").alias("copies"),
        F.first("lists").alias("lists"),
    )
    # Node ids are nondeterministic, so materialize them before anything reads them.
    nodes = materialize(distinct.withColumn("node", F.monotonically_increasing_id()))

    members = _build_candidate_groups(nodes, similarity, block_texts)
    components = _find_connected_components(
        texts, nodes.select("node", "key", "content"), members, similarity, block_texts
    )
    representatives = materialize(
        components.groupBy("component").agg(first_key().alias("keeper"))
    )
    near_dup_keys = lookup_join(components, representatives, ["component"]).select(
        "content", F.col("keeper").alias("key")
    )
    exact_dup_keys = nodes.filter(F.col("copies") > 1).select("content", "key")
    canonical_keys = materialize(
        near_dup_keys.unionByName(exact_dup_keys)
        .groupBy("content")
        .agg(first_key().alias("keeper"))
    )
    resolved = lookup_join(sketches.drop("lists"), canonical_keys, ["content"])
    return resolved.select(
        "key", "n_shingles", F.coalesce("keeper", "key").alias("keeper")
    )


def _build_candidate_groups(
    nodes: DataFrame, similarity: SimilarityConfig, block_texts: int
) -> DataFrame:
    """Return one row per `family` and `node`, with `n_shingles`, its slots (`room`) and the group total (`family_room`)."""
    postings = _build_postings(nodes)
    shared_postings = lookup_join(
        postings,
        materialize(_count_postings(postings).filter(F.col("length") > 1)),
        ["list"],
        "inner",
    )
    shortest_first = F.sort_array(F.collect_list(F.struct("length", "list", "family")))[
        "family"
    ]
    node_groups = shared_postings.groupBy("node").agg(shortest_first.alias("families"))
    node_groups = node_groups.join(nodes.select("node", "n_shingles"), "node")

    # Prefix filter: two similar sketches both retain the shortest posting list they share.
    prefix_length = (
        F.size("families") - _min_shared_lists(F.col("n_shingles"), similarity) + 1
    )
    node_groups = node_groups.filter(prefix_length > 0).withColumn(
        "families", F.array_distinct(F.slice("families", 1, prefix_length))
    )
    node_groups = materialize(node_groups)

    merge_targets = node_groups.select(
        F.col("node").alias("family"), F.array_min("families").alias("joined")
    )
    remapped = lookup_join(
        node_groups.select(F.explode("families").alias("family"), "node", "n_shingles"),
        merge_targets,
        ["family"],
    )
    n_slots = F.least(
        1 + F.floor(F.col("n_shingles") / _SHINGLES_PER_SLOT), F.lit(block_texts)
    ).alias("room")
    group_id = F.coalesce("joined", "family").alias("family")
    members = materialize(
        remapped.select(group_id, "node", "n_shingles", n_slots).distinct()
    )

    groups = members.groupBy("family").agg(
        F.count("*").alias("size"), F.sum("room").alias("family_room")
    )
    groups = materialize(groups.filter(F.col("size") > 1).drop("size"))
    return materialize(lookup_join(members, groups, ["family"], "inner"))


def _build_postings(nodes: DataFrame) -> DataFrame:
    return nodes.select("node", F.explode("lists").alias("list"))


def _count_postings(postings: DataFrame) -> DataFrame:
    """Return each posting list's `length` and minimum node, which serves as its group id (`family`)."""
    return postings.groupBy("list").agg(
        F.count("*").alias("length"), F.min("node").alias("family")
    )


def _min_shared_lists(n_shingles: Column, similarity: SimilarityConfig) -> Column:
    """Return a lower bound on the number of posting lists a set shares with any similar set.

    The bound is guaranteed if their union must fit in a sketch, and holds with high probability otherwise.
    """
    intact_key_percent = 100 - similarity.key_values * (100 - similarity.percent)
    guaranteed_bound = F.ceil(n_shingles * intact_key_percent / 100)
    union_fits = 100 * n_shingles <= similarity.percent * similarity.sketch_size
    probabilistic_bound = F.lit(similarity.sure_agreements(similarity.key_values))
    return (
        F.when(union_fits, guaranteed_bound)
        .otherwise(F.least(guaranteed_bound, probabilistic_bound))
        .cast("int")
    )


def _find_connected_components(
    texts: DataFrame,
    nodes: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
    block_texts: int,
) -> DataFrame:
    """Return the nodes that belong to a candidate group, labeled with their `component`."""
    candidate_nodes = materialize(nodes.join(members.select("node").distinct(), "node"))
    node_texts = materialize(
        join_annotations(texts, candidate_nodes, "inner")
        .dropDuplicates(["key"])
        .select("node", "text")
    )
    vertices = candidate_nodes.withColumn("node", F.col("node").cast("string"))

    def find_edges(blocks: DataFrame) -> DataFrame:
        exploded = blocks.join(node_texts, "node").select(
            F.explode("blocks").alias("block"), "component", "text"
        )
        partitioned = exploded.repartition(
            shuffle_partitions(texts.sparkSession), "block"
        )
        return partitioned.sortWithinPartitions("block").mapInArrow(
            partial(_find_block_edges, similarity=similarity),
            "one string, other string",
        )

    small_block_size = max(block_texts // _OVERLAPPING_BLOCK_DIVISOR, 1)
    singletons = members.withColumn("component", F.col("node").cast("string"))
    components = materialize(
        with_component(
            vertices,
            find_edges(_assign_overlapping_blocks(singletons, small_block_size)),
        )
    )

    node_components = components.select(F.col("node").cast("long"), "component")
    unmerged = materialize(
        _find_unmerged_groups(
            members.filter(F.col("family_room") > small_block_size).join(
                node_components, "node"
            )
        )
    )
    if unmerged.isEmpty():
        return components
    remaining_blocks = _covering_blocks(
        _find_unmerged_groups(
            _prune_by_jaccard_bound(unmerged, node_texts, similarity)
        ),
        block_texts,
    )
    return materialize(
        with_component(
            components.withColumn("node", F.col("component")),
            find_edges(remaining_blocks),
        )
    )


def _assign_overlapping_blocks(members: DataFrame, size: int) -> DataFrame:
    """Add `blocks`: one block for a small group, or up to two overlapping half-size blocks per member of a large one."""
    n_blocks = F.when(
        F.col("family_room") > size, F.ceil(4 * F.col("family_room") / size)
    ).otherwise(1)
    buckets = [
        F.pmod(F.xxhash64(F.lit(seed), "family", "node"), n_blocks) for seed in range(2)
    ]
    return members.withColumn(
        "blocks",
        F.array_distinct(
            F.array(*(F.xxhash64("family", bucket) for bucket in buckets))
        ),
    )


def _find_unmerged_groups(members: DataFrame) -> DataFrame:
    """Return members of groups with multiple components, adding `family_room` and the largest component (`core`)."""
    members = materialize(
        members.select("family", "node", "n_shingles", "room", "component")
    )
    components = members.groupBy("family", "component").agg(F.sum("room").alias("room"))
    largest_component = F.max(F.struct("room", "component")).alias("core")
    groups = components.groupBy("family").agg(
        F.sum("room").alias("family_room"), largest_component
    )
    return lookup_join(
        members,
        materialize(groups.filter("core.room < family_room")),
        ["family"],
        "inner",
    )


def _prune_by_jaccard_bound(
    members: DataFrame, node_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members that can still reach the threshold, given that unique (`private`) shingles only add to the union."""
    texts = node_texts.join(members.select("node").distinct(), "node", "left_semi")
    shingle_sets = texts.mapInArrow(
        partial(_compute_shingle_sets, width=similarity.shingle_words),
        "node long, lists array<long>",
    )
    unique_shingles = _count_postings(_build_postings(shingle_sets)).filter(
        F.col("length") == 1
    )
    unique_counts = unique_shingles.groupBy(F.col("family").alias("node")).agg(
        F.count("*").alias("private")
    )

    members = materialize(
        members.join(unique_counts, "node", "left").fillna({"private": 0})
    )
    min_unique_counts = materialize(
        members.groupBy("family").agg(F.min("private").alias("least_private"))
    )
    max_intersection = F.col("n_shingles") - F.col("private")
    min_union = F.col("n_shingles") + F.col("least_private")
    return lookup_join(members, min_unique_counts, ["family"]).filter(
        100 * max_intersection >= similarity.percent * min_union
    )


def _covering_blocks(members: DataFrame, size: int) -> DataFrame:
    """Assign `blocks` so that each member outside its group's `core` shares a block with every other member."""
    # Within a group, non-core buckets are numbered before core buckets.
    n_outer_buckets = F.ceil((F.col("family_room") - F.col("core.room")) / size)
    n_core_buckets = F.ceil(F.col("core.room") / size)
    in_core = F.col("component") == F.col("core.component")
    node_hash = F.xxhash64("node")
    bucket = F.when(
        in_core, n_outer_buckets + F.pmod(node_hash, n_core_buckets)
    ).otherwise(F.pmod(node_hash, n_outer_buckets))
    paired_buckets = F.sequence(
        F.lit(0),
        F.when(in_core, n_outer_buckets).otherwise(n_outer_buckets + n_core_buckets)
        - 1,
    )
    blocks = F.transform(
        paired_buckets,
        lambda other: F.xxhash64(
            "family", F.least(bucket, other), F.greatest(bucket, other)
        ),
    )
    return members.select("node", "component", blocks.alias("blocks"))


def _compute_sketches(
    rows: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches.slice_batches(rows):
        shingle_sets = Shingles(batch["text"], similarity.shingle_words).hashed()
        sizes = pa.array([len(hashes) for hashes in shingle_sets], pa.int64())
        posting_keys = build_posting_keys(shingle_sets, similarity)
        yield pa.record_batch(
            {
                "key": batch["key"],
                "content": batch["content"],
                "n_shingles": sizes,
                "lists": posting_keys,
            }
        )


def _compute_shingle_sets(
    rows: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches.slice_batches(rows):
        shingle_sets = [
            hashes.view(np.int64) for hashes in Shingles(batch["text"], width).hashed()
        ]
        yield pa.record_batch(
            {
                "node": batch["node"],
                "lists": pa.array(shingle_sets, pa.list_(pa.int64())),
            }
        )


def _find_block_edges(
    rows: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield edges between components that have similar texts in the same block."""
    min_estimate = (similarity.sure_agreements(1) - 0.5) / similarity.sketch_size
    for batch in batches.slice_batches_by_key(rows, "block"):
        shingles = Shingles(batch["text"], similarity.shingle_words)
        shingle_hashes = shingles.hashed()
        shingle_ids = shingles.numbered()
        components = batch["component"].dictionary_encode().indices.to_numpy()
        edges = []
        for start, end in pairwise(batches.run_bounds(batch["block"].to_numpy())):
            is_candidate = (
                estimate_similarities(shingle_hashes[start:end], similarity.sketch_size)
                >= min_estimate
            )
            verified_pairs = verify_candidate_pairs(
                shingle_ids[start:end],
                is_candidate,
                components[start:end],
                similarity.percent,
            )
            edges += [(start + src, start + dst) for src, dst in verified_pairs]
        src, dst = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch(
            {"one": batch["component"].take(src), "other": batch["component"].take(dst)}
        )
