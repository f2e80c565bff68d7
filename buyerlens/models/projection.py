"""Two-dimensional PCA projection of customers, with binning and sampling for plots."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    get,
    greatest,
    least,
    lit,
    xxhash64,
)

from buyerlens.functions.vectors import dot
from buyerlens.models.encoding import Encoding
from buyerlens.operators.columns import share_within
from buyerlens.operators.features import FEATURE_KEY
from buyerlens.operators.ranking import top_per_group
from buyerlens.sources.workspace import (
    checkpoint,
    checkpoint_with_aggregates,
    create_local_dataframe,
)


@dataclass(frozen=True)
class Projection:
    """The top two principal axes and their explained variance ratios; empty for constant data."""

    encoding: Encoding
    axes: np.ndarray
    explained_shares: np.ndarray

    @classmethod
    def fit(cls, points: DataFrame, encoding: Encoding) -> Projection:
        """Fit PCA on encoded ``points``, making each axis's largest-magnitude loading positive."""
        varying_slots = [
            slot for slot, deviation in enumerate(encoding.deviations) if deviation
        ]
        if not varying_slots:
            return cls(encoding, np.zeros((0, encoding.dims)), np.zeros(0))
        # Drop constant features so their loadings are exactly 0, but keep the two that PCA needs.
        slots = (
            varying_slots
            if len(varying_slots) > 1
            else [*varying_slots, encoding.deviations.index(0)]
        )
        values = array_to_vector(array(*[get("vector", slot) for slot in slots]))
        model = PCA(k=2, inputCol="values").fit(points.select(values.alias("values")))
        axes = np.zeros((2, encoding.dims))
        axes[:, slots] = [_normalise_axis_sign(axis) for axis in model.pc.toArray().T]
        return cls(encoding, axes, model.explainedVariance.toArray())

    def project(self, points: DataFrame) -> DataFrame:
        """Add ``x`` and ``y`` without centring the vectors. Return no rows if there are no axes."""
        x, y = self.axes if len(self.axes) else np.zeros((2, self.encoding.dims))
        return points.withColumns({"x": dot(x), "y": dot(y)}).filter(
            lit(len(self.axes) > 0)
        )

    def loadings(self, spark: SparkSession) -> DataFrame:
        """Return the loading of each encoded feature on each principal axis."""
        rows = [
            (component, slot, feature, axis[slot], share)
            for component, axis, share in zip((1, 2), self.axes, self.explained_shares)
            for slot, feature in enumerate(self.encoding.features)
        ]
        schema = "component int, slot int, feature string, loading double, explained_share double"
        return create_local_dataframe(spark, rows, schema)


def _normalise_axis_sign(axis: np.ndarray) -> np.ndarray:
    # Complementary one-hot features tie up to rounding error, so break ties by the lowest index.
    dominant_index = np.argmax(np.abs(axis) > np.abs(axis).max() - 1e-9)
    return axis if axis[dominant_index] > 0 else -axis


def density_grid(
    projected: DataFrame, cluster_col: str, n_cells: int = 50
) -> DataFrame:
    """Count points per cluster and cell of a square grid, with each cluster's share of the cell.

    Points with non-finite coordinates are excluded.
    """
    projected, bounds = checkpoint_with_aggregates(
        projected.select(cluster_col, "x", "y").filter(
            (F.abs("x") < np.inf) & (F.abs("y") < np.inf)
        ),
        **{axis: array(F.min(axis), F.max(axis)) for axis in ("x", "y")},
    )

    def cell_index(axis: str) -> Column:
        low, high = bounds[axis]
        position = lit(0) if low == high else (col(axis) - low) / (high - low) * n_cells
        return (
            least(floor(position), lit(n_cells - 1)).cast("int").alias(f"cell_{axis}")
        )

    return (
        projected.groupBy(cluster_col, cell_index("x"), cell_index("y"))
        .agg(count("*").alias("n_points"))
        .withColumn("cell_share", share_within("n_points", ["cell_x", "cell_y"]))
    )


def scatter_sample(
    projected: DataFrame, cluster_col: str, n: int = 500, seed: int = 42
) -> DataFrame:
    """Sample up to ``n`` points per cluster, each weighted by the number of points it represents.

    Sampling uses a hash of the row key, so it does not depend on row order.
    """
    projected = checkpoint(projected.select(*FEATURE_KEY, cluster_col, "x", "y"))
    sample_weight = greatest(count("*") / n, lit(1.0))
    weights = projected.groupBy(cluster_col).agg(sample_weight.alias("represents"))
    hash_order = [xxhash64(lit(seed), *FEATURE_KEY), *FEATURE_KEY]
    sampled = top_per_group(projected, [cluster_col], hash_order, n)
    return sampled.join(weights, cluster_col).select(*projected.columns, "represents")
