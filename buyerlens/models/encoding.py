"""Build feature vectors: one-hot encode country groups and scale every slot to unit variance.

The vectors match those from MLlib's indexer, encoder, assembler and scaler. Here the fit is one
aggregation, the transform is one projection, and any string is a valid country, even an empty one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, get, lit, posexplode

from buyerlens.functions.vectors import sample_deviation
from buyerlens.operators.countries import country_group, sort_groups_by_size
from buyerlens.operators.features import FEATURE_KEY, NUMERIC_FEATURES
from buyerlens.sources.files import overwrite
from buyerlens.sources.workspace import collect_at_most, create_local_dataframe

MAX_SLOTS = 1000

_GROUP_PREFIX = "country_group="
_ENCODING_SCHEMA = "slot int, feature string, deviation double"


@dataclass(frozen=True)
class Encoding:
    """Each slot's feature name and the standard deviation that scales it (0 for a constant slot)."""

    features: tuple[str, ...]
    deviations: tuple[float, ...]

    @classmethod
    def fit(cls, features: DataFrame) -> Encoding:
        """Fit an encoding: the numeric features, then one slot per country group, largest first."""
        summary = features.rollup("country_group").agg(
            count("*").alias("n_rows"), *map(sample_deviation, NUMERIC_FEATURES)
        )
        group_stats = {
            row.country_group: row
            for row in collect_at_most(summary, MAX_SLOTS, "groups")
        }
        overall_stats = group_stats.pop(None, dict.fromkeys(NUMERIC_FEATURES, 0.0))
        group_sizes = {group: row.n_rows for group, row in group_stats.items()}
        n = sum(group_sizes.values())
        stddevs = {name: overall_stats[name] for name in NUMERIC_FEATURES}
        for group in sort_groups_by_size(group_sizes):
            variance = (
                group_sizes[group] * (n - group_sizes[group]) / (n * max(n - 1, 1))
            )
            stddevs[_GROUP_PREFIX + group] = math.sqrt(variance)
        return cls(tuple(stddevs), tuple(stddevs.values()))

    @classmethod
    def fit_numeric(cls, df: DataFrame, columns: Sequence[str]) -> Encoding:
        """Fit an encoding on the given numeric columns only."""
        return cls(
            tuple(columns), tuple(df.agg(*map(sample_deviation, columns)).first())
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Encoding:
        """Load an encoding written by ``save``."""
        rows = sorted(
            collect_at_most(
                spark.read.schema(_ENCODING_SCHEMA).parquet(path), MAX_SLOTS, "slots"
            )
        )
        return cls(
            tuple(row.feature for row in rows), tuple(row.deviation for row in rows)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one Parquet row per slot."""
        slots = zip(range(self.dims), self.features, self.deviations)
        overwrite(create_local_dataframe(spark, slots, _ENCODING_SCHEMA)).parquet(path)

    @property
    def dims(self) -> int:
        """The length of the feature vector."""
        return len(self.features)

    @property
    def groups(self) -> list[str]:
        """The country groups that have a one-hot slot."""
        group_features = [
            name for name in self.features if name.startswith(_GROUP_PREFIX)
        ]
        return [name.removeprefix(_GROUP_PREFIX) for name in group_features]

    def vector(self) -> Column:
        """Return the scaled features as an array column, without mean centring."""
        slots = zip(self._raw_values(), self.deviations)
        return array(
            *[value / stddev if stddev else lit(0.0) for value, stddev in slots]
        )

    def encode(self, features: DataFrame) -> DataFrame:
        """Map countries to the fitted country groups and add the ``vector`` column."""
        regrouped = features.withColumn("country_group", country_group(self.groups))
        return regrouped.withColumn("vector", self.vector())

    def slot_rows(self, features: DataFrame) -> DataFrame:
        """Return the vectors in long format, with each slot's name, raw value and scaled value."""
        return (
            self.encode(features)
            .select(
                "*", posexplode(array(*self._raw_values())).alias("slot", "raw_value")
            )
            .select(
                *FEATURE_KEY,
                "slot",
                "country_group",
                get(lit(list(self.features)), "slot").alias("feature"),
                "raw_value",
                get("vector", "slot").alias("scaled_value"),
            )
        )

    def _raw_values(self) -> list[Column]:
        numeric_cols = [
            col(name) for name in self.features if not name.startswith(_GROUP_PREFIX)
        ]
        one_hot_cols = [col("country_group") == group for group in self.groups]
        return [value.cast("double") for value in numeric_cols + one_hot_cols]
