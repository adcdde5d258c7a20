"""Best-fit packing of chunks into training sequences (Ding et al., "Fewer Truncations Improve Language Modeling").

Chunks of equal length are interchangeable, so the packing plan only needs the length histogram, whose size
is bounded by the sequence length regardless of corpus size. The plan lists slots for each length, and each
chunk is assigned to a slot by its rank among chunks of that length.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.llm.tokens import SEQUENCE_TOKENS
from kerbflow.storage.scratch import materialize

# A salt bucket costs one narrow row, while its chunks may carry token ids, so use more buckets than chunks per bucket.
_SALT_BUCKET_FACTOR = 8


class SlotRange(NamedTuple):
    """Slots for chunks of one `length`: `per_sequence` adjacent slots starting at `offset`, in consecutive sequences."""

    length: int
    first_rank: int
    end_rank: int
    per_sequence: int
    first_sequence: int
    offset: int


def pack_chunks(chunks: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add `sequence_id` and `offset` to chunks with `doc_id`, `piece` and a `length` from 1 to `size`.

    Sequences are numbered from 0 and filled without gaps. The sequence count matches running best-fit decreasing
    chunk by chunk. Duplicate rows each get their own slot. The layout is independent of input partitioning.
    All other columns go through the shuffle, so drop the token ids first if only the layout is needed.
    """
    materialized = materialize(chunks.drop("sequence_id", "offset"), "pieces")
    valid_length = F.when(F.col("length").between(1, size), F.col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces don't have a length from 1 to {size}"
        )

    plan_schema = pa.schema(dict.fromkeys(SlotRange._fields, pa.int64()))
    plan = pa.Table.from_pylist(
        [slots._asdict() for slots in plan_slots(histogram, size)], plan_schema
    )
    plan_df = F.broadcast(chunks.sparkSession.createDataFrame(plan))
    assigned = (
        _rank_within_length(materialized, histogram, size)
        .join(plan_df, "length")
        .filter("first_rank <= rank AND rank < end_rank")
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate chunk `ids` in offset order per `sequence_id`, with `doc_ids` and `lengths` for attention masks."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def plan_slots(histogram: Mapping[int, int], size: int) -> list[SlotRange]:
    """Run best-fit decreasing on a length histogram, treating identically filled sequences as one range.

    Each length splits at most one range into at most three, so the bound on plan size depends only on `size`.
    """
    plan = []
    # (free tokens, first sequence, sequence count), least free space first. Start with one empty sequence per chunk.
    ranges = [(size, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free_tokens, first_sequence, n_available = ranges.pop(
                bisect_left(ranges, (length,))
            )
            # The best-fit sequence remains the best fit, so fill it until no more chunks fit.
            per_sequence = min(free_tokens // length, count - rank)
            n_used = min(n_available, (count - rank) // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + n_used * per_sequence,
                    per_sequence,
                    first_sequence,
                    size - free_tokens,
                )
            )
            rank += n_used * per_sequence
            insort(
                ranges, (free_tokens - per_sequence * length, first_sequence, n_used)
            )
            if n_used < n_available:
                insort(
                    ranges, (free_tokens, first_sequence + n_used, n_available - n_used)
                )
    return plan


def _rank_within_length(
    chunks: DataFrame, histogram: Mapping[int, int], size: int
) -> DataFrame:
    """Return each chunk as a `row` struct, with its `length` and zero-based `rank` among chunks of that length.

    The data may be skewed towards full-length chunks, so n chunks of one length are salted into O(sqrt(n)) buckets.
    """
    sqrt_count = F.lit(
        [math.isqrt(histogram.get(length, 1)) for length in range(size + 1)]
    )[F.col("length")]
    salt = F.pmod(
        F.xxhash64("doc_id", "piece"), _SALT_BUCKET_FACTOR * sqrt_count
    ).alias("lane")
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    bucket_offsets = (
        chunks.groupBy("length", salt)
        .count()
        .select("length", "lane", rank_offset.alias("ranks_before"))
    )

    salted = chunks.select(F.struct("*").alias("row"), "length", salt)
    salted = salted.join(bucket_offsets.hint("shuffle_hash"), ["length", "lane"])
    rank_in_bucket = (
        F.row_number().over(
            Window.partitionBy("length", "lane").orderBy("row.doc_id", "row.piece")
        )
        - 1
    )
    return salted.select(
        "row", "length", (F.col("ranks_before") + rank_in_bucket).alias("rank")
    )
