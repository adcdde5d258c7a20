"""Join to a lookup table when the join key may be heavily skewed.

Adaptive query execution can't be relied on for this. It doesn't split a skewed join whose other side is aggregated
by the same key, and with thousands of partitions its statistics give little more than the average partition size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.sizing import fits_broadcast, shuffle_partitions, task_rows
from kerbflow.storage.scratch import materialize

# Enough samples to estimate a hot key's row count to within about 10%.
_SAMPLED_PER_TASK = 100


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a left, inner, left_semi or left_anti join to a lookup table that has few rows per key.

    The columns of `df` come first. A small lookup table is broadcast. Otherwise `df` is scanned once more to
    find its hot keys, including null; those rows are salted and the lookup rows are replicated for each salt.
    """
    joined = (
        df.join(lookup, list(keys), how)
        if fits_broadcast(lookup)
        else _salted_join(df, lookup, keys, how)
    )
    return joined.select(*df.columns, *joined.drop(*df.columns).columns)


def with_hot_key_flag(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `_is_hot`: whether the row's key has too many rows for one task. Requires an extra scan of `df`."""
    flagged = df.join(
        F.broadcast(_find_hot_keys(df, keys)),
        F.struct(*keys) == F.col("_hot_key"),
        "left",
    )
    return flagged.select(*df.columns, F.isnotnull("_salts").alias("_is_hot"))


def hot_keys(
    df: DataFrame, keys: Sequence[str], task_fraction: float = 1.0
) -> DataFrame:
    """Return keys exceeding `task_fraction` of a task's rows, at most one per shuffle partition. Rescans `df`."""
    return _find_hot_keys(df, keys, task_fraction).select("_hot_key.*")


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    salt_counts = _find_hot_keys(df, keys)
    if salt_counts.isEmpty():
        return df.join(lookup, list(keys), how)

    def with_salt_count(side: DataFrame) -> DataFrame:
        return side.join(
            F.broadcast(salt_counts), F.struct(*keys) == F.col("_hot_key"), "left"
        ).fillna({"_salts": 1})

    # Salt by partition id: unlike a random salt it is stable across retries; unlike a hash it splits exact duplicates.
    salted = with_salt_count(df).select(
        *df.columns, (F.spark_partition_id() % F.col("_salts")).alias("_salt")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    replicated = with_salt_count(lookup).select(
        *lookup.columns, all_salts.alias("_salt")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(
    df: DataFrame, keys: Sequence[str], task_fraction: float = 1.0
) -> DataFrame:
    """Return the hot keys and the number of `_salts` each needs, materialized so that both join sides agree.

    The result is capped at one key per shuffle partition, which bounds the broadcast: no further key can
    exceed the average partition size.
    """
    spark = df.sparkSession
    max_rows = task_fraction * task_rows(spark)
    sample_fraction = min(1.0, _SAMPLED_PER_TASK / max_rows)
    salt_count = F.ceil(F.count("*") / (sample_fraction * max_rows))
    sample = df.select(F.struct(*keys).alias("_hot_key")).sample(
        sample_fraction, seed=0
    )
    salt_counts = (
        sample.groupBy("_hot_key")
        .agg(salt_count.alias("_salts"))
        .filter(F.col("_salts") > 1)
    )
    return materialize(
        salt_counts.orderBy(F.desc("_salts")).limit(shuffle_partitions(spark)),
        "hot-keys",
    )
