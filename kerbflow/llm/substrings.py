"""Remove passages that occur more than once in a corpus.

An FM-index is built for each shard of the text. Text is streamed through it backwards, and a window of
words is a duplicate wherever the matching statistics reach the full window length.

Streaming all text through all shards would be quadratic, so the text is partitioned by content. Every window
has a *seed*, its short word n-gram with the smallest hash (a minimizer). Identical windows have the same seed,
so it is enough to co-locate all windows that share a seed. A seed's partition key, `home`, is derived from
the position of its first occurrence. Consecutive seeds of a copied passage therefore share a partition key,
and the passage is shuffled as a single excerpt.

A hot seed, one with many occurrences, would skew its partition. Its windows go through a second pass that
uses the whole window as the seed. All excerpts for a partition key then come from one short range of text,
and since excerpts are deduplicated before indexing, their number no longer depends on the corpus size.

Hashes are only used for partitioning. Duplicates are detected by the index, which compares the actual words.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm import batches
from kerbflow.llm.columns import (
    WORD,
    bind,
    fingerprint,
    gaps_between,
    merge_spans,
    span,
    words_of,
)
from kerbflow.llm.corpus import select_texts_by_key, join_annotations
from kerbflow.llm.fm_index import FMIndex
from kerbflow.operators.lookups import lookup_join
from kerbflow.sizing import shuffle_partitions
from kerbflow.storage.scratch import leaves_only_result, materialize

WINDOW_WORDS = 35
HOT_SEED_THRESHOLD = 64

# Number of consecutive windows of a first occurrence per partition key, for short seeds and whole-window seeds.
_HOME_WINDOWS, _CROWDED_HOME_WINDOWS = 128, 16
# Excerpts are searched in lockstep, so they are split at about this many windows to bound the longest one.
_EXCERPT_WINDOWS = 256


def deduplicate_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, crowd: int = HOT_SEED_THRESHOLD
) -> DataFrame:
    """Return `doc_id`, the remaining `text`, the removed word `spans` and `n_removed` for each row.

    A word and its trailing whitespace are removed if it is part of `window` consecutive words that also occur
    at another position, in the same document or another. All occurrences are removed, so a duplicate row at
    least one window long loses all its words. Shorter, null and empty texts are unchanged. `crowd` is the
    occurrence count above which a seed is considered hot, and only affects partitioning.
    """
    texts = select_texts_by_key(docs)
    annotated = join_annotations(texts, _removed_spans(texts, window, crowd))
    spans = F.coalesce("spans", F.array())
    n_removed = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, removed: acc + removed["end"] - removed["start"],
    )
    remaining_text = F.when(F.isnull("spans"), F.col("text")).otherwise(
        _remove_spans(F.col("text"), F.col("spans"))
    )
    return annotated.select(
        "key.doc_id",
        remaining_text.alias("text"),
        spans.alias("spans"),
        n_removed.alias("n_removed"),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def concat_remaining_words(words: Column) -> Column:
        segments = F.transform(
            gaps_between(spans, F.size(words)),
            lambda gap: _slice_words(words, gap["start"], gap["end"]),
        )
        return F.array_join(F.flatten(segments), "")

    leading_whitespace = F.regexp_extract(text, r"^\s*", 0)
    return F.concat(
        leading_whitespace,
        bind(
            F.regexp_extract_all(text, F.lit(rf"{WORD}\s*"), 0), concat_remaining_words
        ),
    )


def _slice_words(words: Column, start: Column, end: Column) -> Column:
    return F.slice(words, start + 1, end - start)


@leaves_only_result
def _removed_spans(texts: DataFrame, window: int, crowd: int) -> DataFrame:
    return _find_repeated_spans(
        texts.withColumn("copies", F.lit(1).cast("long")),
        window,
        (window + 2) // 3,
        crowd,
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, seed_words: int, crowd: int
) -> DataFrame:
    """Return `key` and `spans` for texts with repeated windows. Each input row represents `copies` identical texts."""
    excerpts = materialize(
        _extract_excerpts(
            texts, _route_windows(texts, window, seed_words, crowd), window
        )
    )
    distinct_excerpts = excerpts.groupBy(
        F.col("excerpt").alias("key"), "home", "text"
    ).agg(F.sum("copies").alias("copies"))

    shards = distinct_excerpts.filter(F.isnotnull("home")).repartition(
        shuffle_partitions(texts.sparkSession), "home"
    )
    excerpt_spans = shards.sortWithinPartitions("home").mapInArrow(
        partial(_search_shards, window=window),
        "key binary, spans array<struct<start:int,end:int>>",
    )
    if not excerpts.filter(F.isnull("home")).isEmpty():
        hot_excerpts = materialize(
            distinct_excerpts.filter(F.isnull("home")).drop("home")
        )
        excerpt_spans = excerpt_spans.unionByName(
            _find_repeated_spans(hot_excerpts, window, window, crowd)
        )

    excerpt_spans = materialize(excerpt_spans.withColumnRenamed("key", "excerpt"))
    matches = lookup_join(
        excerpts.select("key", "offset", "excerpt"), excerpt_spans, ["excerpt"], "inner"
    )
    absolute_span = span(
        F.col("offset") + F.col("start"), F.col("offset") + F.col("end")
    )
    spans = matches.select("key", "offset", F.inline("spans"))
    return spans.groupBy("key").agg(
        merge_spans(F.collect_set(absolute_span)).alias("spans")
    )


def _route_windows(
    texts: DataFrame, window: int, seed_words: int, crowd: int
) -> DataFrame:
    """Return per `key` the `runs` of windows with a repeated seed, each with its partition key (null for hot seeds)."""
    schema = f"key {texts.schema['key'].dataType.simpleString()}, copies long, seed long, start int, end int"
    seeds = materialize(
        texts.mapInArrow(
            partial(_find_seeds, window=window, seed_words=seed_words), schema
        )
    )

    is_final_pass = seed_words == window
    position_bucket = F.floor(
        F.col("start") / (_CROWDED_HOME_WINDOWS if is_final_pass else _HOME_WINDOWS)
    )
    location_key = F.shiftright(F.xxhash64("key"), 1) + position_bucket
    seed_counts = seeds.groupBy("seed").agg(
        F.sum("copies").alias("places"), F.min(location_key).alias("home")
    )
    partition_key = (
        F.col("home")
        if is_final_pass
        else F.when(F.col("places") <= crowd, F.col("home"))
    )
    seed_partitions = materialize(
        seed_counts.filter(F.col("places") > 1).select(
            "seed", partition_key.alias("home")
        )
    )

    repeated_seeds = lookup_join(
        seeds.drop("copies"), seed_partitions, ["seed"], "inner"
    )
    runs = F.sort_array(F.collect_set(F.struct("start", "end", "home")))
    return materialize(
        repeated_seeds.groupBy("key").agg(bind(runs, _merge_runs).alias("runs"))
    )


def _merge_runs(runs: Column) -> Column:
    def is_boundary(left: Column, right: Column) -> Column:
        same_chunk = F.floor(left["start"] / _EXCERPT_WINDOWS) == F.floor(
            right["start"] / _EXCERPT_WINDOWS
        )
        can_merge = (
            (left["end"] == right["start"])
            & left["home"].eqNullSafe(right["home"])
            & same_chunk
        )
        return ~F.coalesce(can_merge, F.lit(False))

    first_runs = F.filter(runs, lambda run, i: is_boundary(F.get(runs, i - 1), run))
    last_runs = F.filter(runs, lambda run, i: is_boundary(run, F.get(runs, i + 1)))
    return F.zip_with(
        first_runs, last_runs, lambda first, last: first.withField("end", last["end"])
    )


def _extract_excerpts(texts: DataFrame, routes: DataFrame, window: int) -> DataFrame:
    """Return each run's words as `text`, with their `offset` in the source text and their fingerprint as `excerpt`."""

    def build_excerpts(words: Column) -> Column:
        def run_to_excerpt(run: Column) -> Column:
            text = F.array_join(
                _slice_words(words, run["start"], run["end"] + window - 1), " "
            )
            return F.struct(
                run["start"].alias("offset"),
                run["home"].alias("home"),
                text.alias("text"),
            )

        return F.transform("runs", run_to_excerpt)

    excerpts = join_annotations(texts, routes, "inner").select(
        "key", "copies", F.inline(bind(words_of(F.col("text")), build_excerpts))
    )
    return excerpts.withColumn("excerpt", fingerprint(F.col("text")))


def _find_seeds(
    rows: Iterator[pa.RecordBatch], window: int, seed_words: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row for each run of windows [`start`, `end`) that share the same seed position."""
    for batch in batches.slice_batches(rows):
        words, bounds = batches.split_words(batch["text"])
        n_windows = np.maximum(np.diff(bounds) - window + 1, 0)
        if not n_windows.any():
            continue
        seeds = batches.tuple_hashes(
            _transposed_windows(batches.hash_words(words), seed_words)
        )
        # Pack the position into the low 32 bits so that ties on the smallest hash resolve to the leftmost one.
        sort_keys = seeds >> 32 << 32 | np.arange(len(seeds), dtype=np.uint64)
        starts = batches.concat_ranges(bounds[:-1], n_windows)
        seed_positions = reduce(
            np.minimum, _transposed_windows(sort_keys, window - seed_words + 1)
        )[starts].astype(np.uint32)

        runs = batches.run_bounds(seed_positions)
        row_indices = np.searchsorted(bounds, starts[runs[:-1]], side="right") - 1
        start = (starts[runs[:-1]] - bounds[row_indices]).astype(np.int32)
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_indices),
                "copies": batch["copies"].take(row_indices),
                "seed": seeds[seed_positions[runs[:-1]]].view(np.int64),
                "start": start,
                "end": start + np.diff(runs).astype(np.int32),
            }
        )


def _transposed_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Return a view whose row j holds the j-th element of every sliding window."""
    return np.lib.stride_tricks.sliding_window_view(values, width).T


def _search_shards(
    rows: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Index each shard, stream its excerpts through the index, and emit the spans of repeated windows."""
    for shard in batches.slice_batches_by_key(rows, "home"):
        words, bounds = batches.split_words(shard["text"])
        encoded = words.dictionary_encode()
        symbols = encoded.indices.to_numpy()
        index = FMIndex(symbols, bounds, len(encoded.dictionary), longest=window)
        # An excerpt always matches itself, which only counts as a duplicate if it represents multiple copies.
        min_occurrences = np.where(shard["copies"].to_numpy() > 1, 1, 2)
        match_starts = np.flatnonzero(
            index.matching_statistics(symbols, bounds, min_occurrences) == window
        )

        row_indices = np.searchsorted(bounds, match_starts, side="right") - 1
        runs = batches.run_bounds(
            match_starts + row_indices - np.arange(len(match_starts))
        )
        row_indices = row_indices[runs[:-1]]
        start = (match_starts[runs[:-1]] - bounds[row_indices]).astype(np.int32)
        end = start + np.diff(runs).astype(np.int32) + window - 1
        excerpt_bounds = batches.run_bounds(row_indices)
        spans = batches.to_list_array(
            pa.StructArray.from_arrays([start, end], ["start", "end"]), excerpt_bounds
        )
        yield pa.record_batch(
            {"key": shard["key"].take(row_indices[excerpt_bounds[:-1]]), "spans": spans}
        )
