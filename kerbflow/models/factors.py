"""Multiplicative factor model with parameters stored as tables.

Device and location cardinality is too high for a model that must fit in a single process. Each prediction is a
base rate multiplied by one factor per feature. Factors are fitted with aggregations and applied with joins, so
the model scales with fleet size like any other table.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.operators.lookups import lookup_join
from kerbflow.storage.scratch import save

_LEVEL_SCHEMA = "level bigint, factor double"


@dataclass(frozen=True)
class FactorModel:
    """Model specification. Fitted parameters are stored separately, under the path passed to `fit`.

    factors: maps each factor name to the columns defining its levels. Each is fitted to the earlier ones' residuals.
    prior: smoothing strength, in target units. Shrinks the factors of sparse levels towards 1.
    default_rate: fallback base rate when there is no training data.
    exposure: optional column that the target is proportional to.
    """

    factors: Mapping[str, Sequence[str]]
    prior: float
    default_rate: float
    exposure: str | None = None

    def fit(self, df: DataFrame, target: str, path: str) -> None:
        """Fit the model to a non-negative target and save it to a new path. Scans `df` once per factor."""
        rate = F.coalesce(
            F.try_divide(F.sum(target), F.sum(self._exposure())),
            F.lit(self.default_rate),
        )
        base_rate_df = save(df.agg(rate.alias("rate")), f"{path}/base")
        df = self._with_base(df, base_rate_df)
        for name, columns in self.factors.items():
            factor = (F.sum(target) + self.prior) / (F.sum("_expected") + self.prior)
            levels = (
                df.groupBy(*columns)
                .agg(factor.alias("factor"))
                .withColumn("level", self._level(name))
            )
            df = self._with_factor(df, name, save(levels, f"{path}/{name}"))

    def predict(self, df: DataFrame, path: str, prediction_col: str) -> DataFrame:
        """Add `prediction_col` using the model saved at `path`. Unseen levels default to a factor of 1."""
        spark = df.sparkSession
        scored = self._with_base(
            df, spark.read.schema("rate double").parquet(f"{path}/base")
        )
        for name in self.factors:
            scored = self._with_factor(
                scored, name, spark.read.schema(_LEVEL_SCHEMA).parquet(f"{path}/{name}")
            )
        return scored.withColumnRenamed("_expected", prediction_col)

    def _exposure(self) -> Column:
        return F.lit(1.0) if self.exposure is None else F.col(self.exposure)

    def _level(self, name: str) -> Column:
        """Hash the factor's columns into a single join key. Null is treated as a distinct level."""
        return F.xxhash64(
            *(
                part
                for column in self.factors[name]
                for part in (F.isnull(column), column)
            )
        )

    def _with_base(self, df: DataFrame, base_rate_df: DataFrame) -> DataFrame:
        return df.withColumn("_expected", self._exposure() * base_rate_df.first().rate)

    def _with_factor(self, df: DataFrame, name: str, levels: DataFrame) -> DataFrame:
        joined = lookup_join(
            df.withColumn("level", self._level(name)),
            levels.select("level", "factor"),
            ["level"],
        )
        expected = F.col("_expected") * F.coalesce("factor", F.lit(1.0))
        return joined.withColumn("_expected", expected).select(*df.columns)
