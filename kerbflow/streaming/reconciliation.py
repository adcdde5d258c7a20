"""Reconciliation of landed data against the broker log."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.feeds import FEEDS, Feed
from kerbflow.operators.decoding import decode
from kerbflow.storage.scratch import save
from kerbflow.streaming.landing import read_landed


def reconcile(
    messages: DataFrame,
    landed_root: str,
    report_path: str,
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Write and return a report of records with mismatched counts: `feed`, its fields, `in_log` and `landed`.

    Landed rows have no partition or offset, so records are compared on all fields, with null equal to null and
    NaN equal to NaN. Producer retries are counted on both sides. Neither the log nor the landed data is modified.
    """

    def find_mismatches(feed: Feed) -> DataFrame:
        sent_df = decode(messages, feed).withColumn("is_sent", F.lit(True))
        landed_df = read_landed(messages.sparkSession, landed_root, feed).withColumn(
            "is_sent", F.lit(False)
        )
        count_exprs = [
            F.count_if("is_sent").alias("in_log"),
            F.count_if(~F.col("is_sent")).alias("landed"),
        ]
        counts_df = (
            sent_df.unionByName(landed_df).groupBy(*feed.columns).agg(*count_exprs)
        )
        return counts_df.filter(F.col("in_log") != F.col("landed")).select(
            F.lit(feed.name).alias("feed"), "*"
        )

    report_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(find_mismatches, feeds),
    )
    return save(report_df, report_path)
