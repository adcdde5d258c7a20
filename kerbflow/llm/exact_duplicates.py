"""Exact deduplication that does not rely on hashes to decide text equality.

Texts are split into fixed-size blocks, which are sorted to assign equal blocks the same integer id (`name`).
Adjacent ids are then paired and assigned new ids in the same way, level by level, until each text has a single
id (Karp, Miller and Rosenberg, 1972). That id and its level identify the content. The texts are shuffled once,
in rows of bounded size, and each later level has at most two thirds as many rows as the previous one.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.llm.columns import WHITESPACE_CHARS, bind
from kerbflow.llm.corpus import first_key, filter_by_keys, select_texts_by_key
from kerbflow.operators.lookups import lookup_join
from kerbflow.sizing import shuffle_partitions
from kerbflow.storage.scratch import leaves_only_result, materialize

BLOCK_BYTES = 2048

_BUCKETS_PER_TASK = 64


def find_exact_duplicate_groups(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each row's `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` (for matching across runs).

    Texts are compared with all whitespace removed, so null, empty and blank texts form one group. Each group
    keeps the row with the most code points, breaking ties by smallest id, nulls last. Identical rows each
    count towards `group_size` and get the same `kept` value.
    """
    groups = _exact_groups(select_texts_by_key(docs), block_bytes)
    is_kept = (F.col("key") == F.col("keeper")).alias("kept")
    return groups.select(
        "key.doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        is_kept,
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Keep exactly one row per duplicate group, preserving the input columns."""
    return filter_by_keys(
        docs,
        _exact_groups(select_texts_by_key(docs), block_bytes).filter(
            F.col("key") == F.col("keeper")
        ),
    )


@leaves_only_result
def _exact_groups(texts: DataFrame, block_bytes: int) -> DataFrame:
    content = reduce(
        lambda text, char: F.replace(text, F.lit(char)), WHITESPACE_CHARS, F.col("text")
    ).cast("binary")
    n_blocks = F.greatest(F.ceil(F.length("content") / block_bytes), F.lit(1)).cast(
        "int"
    )
    normalized = texts.withColumn("content", content).withColumn("parts", n_blocks)
    metadata = materialize(
        normalized.select(
            "key",
            "parts",
            F.length("text").alias("n_chars"),
            F.sha2("content", 256).alias("text_sha256"),
        )
    )

    blocks = normalized.select(
        "key",
        "parts",
        F.posexplode(_split_blocks(block_bytes)).alias("position", "value"),
    )
    content_ids = materialize(
        _compute_content_ids(blocks, metadata.agg(F.sum("parts")).first()[0] or 0)
    )
    with_ids = materialize(lookup_join(metadata, content_ids, ["key"]))
    groups = with_ids.groupBy("level", "name").agg(
        F.count("*").alias("group_size"), first_key(-F.col("n_chars")).alias("keeper")
    )
    with_groups = lookup_join(with_ids, materialize(groups), ["level", "name"])
    return with_groups.select("key", "keeper", "group_size", "text_sha256")


def _split_blocks(size: int) -> Column:
    indices = F.sequence(F.lit(0), F.col("parts") - 1)
    return bind(
        F.col("content"),
        lambda data: F.transform(
            indices, lambda i: data.substr(i * size + 1, F.lit(size))
        ),
    )


def _compute_content_ids(values: DataFrame, n_values: int) -> DataFrame:
    """Reduce each `key`'s blocks to a single id, returned as `name` with the `level` at which it was reached."""
    completed = []
    while n_values or not completed:
        ids = _assign_value_ids(values, n_values)
        completed.append(
            ids.filter(F.col("parts") == 1).select(
                "key", F.lit(len(completed)).alias("level"), "name"
            )
        )
        pending = ids.filter(F.col("parts") > 1)
        values = _pair_adjacent_ids(pending)
        n_values = pending.count() // 2
    return reduce(DataFrame.unionByName, completed).distinct()


def _pair_adjacent_ids(ids: DataFrame) -> DataFrame:
    """Combine each pair of adjacent ids into one `value`. A trailing unpaired id is padded with null."""
    left, right = (
        F.max(F.when(F.col("position") % 2 == side, F.col("name"))) for side in (0, 1)
    )
    parent_cols = F.shiftright(F.col("parts") + 1, 1).alias("parts"), F.shiftright(
        "position", 1
    ).alias("position")
    return ids.groupBy("key", *parent_cols).agg(
        F.struct(left.alias("left"), right.alias("right")).alias("value")
    )


def _assign_value_ids(values: DataFrame, n_values: int) -> DataFrame:
    """Replace `value` with an integer id, `name`, that two rows share if and only if their values are equal.

    An id encodes a bucket and the value's rank within it; hashes only select the bucket. Skewed values, which
    exceed one task's share of the roughly `n_values` rows, are salted across buckets and take their minimum id.
    """
    n_tasks = shuffle_partitions(values.sparkSession)
    n_buckets = n_tasks * _BUCKETS_PER_TASK
    rows_per_task = max(n_values / n_tasks, 1)
    hashed = values.withColumn("hash", F.xxhash64("value"))
    # Few values can exceed `rows_per_task`, so both broadcast tables have at most a few rows per task.
    hot_hashes = (
        hashed.groupBy("hash")
        .agg(F.ceil(F.count("*") / rows_per_task).alias("salts"))
        .filter(F.col("salts") > 1)
    )
    salt = F.pmod(F.xxhash64("key", "position"), F.col("salts"))
    bucketed = hashed.join(F.broadcast(hot_hashes), "hash", "left").withColumn(
        "bucket", F.pmod(F.xxhash64("hash", salt), F.lit(n_buckets))
    )

    window = Window.partitionBy("bucket").orderBy("value")
    value_id = F.dense_rank().over(window).cast("long") * n_buckets + F.col("bucket")
    is_first_hot_row = F.isnotnull("salts") & (
        F.row_number().over(window) == F.rank().over(window)
    )
    hot_value = F.when(is_first_hot_row, F.col("value"))
    with_ids = materialize(
        bucketed.select(
            "key",
            "parts",
            "position",
            value_id.alias("name"),
            hot_value.alias("hot_value"),
        )
    )

    min_id = F.min("name").over(Window.partitionBy("hot_value"))
    id_mapping = with_ids.filter(F.isnotnull("hot_value")).select(
        "name", min_id.alias("least")
    )
    resolved = with_ids.join(F.broadcast(id_mapping), "name", "left")
    return resolved.select(
        "key", "parts", "position", F.coalesce("least", "name").alias("name")
    )
