"""Linear and rank correlations between model features, for identifying redundant features."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, when

from buyerlens.operators.features import FEATURE_KEY, NUMERIC_FEATURES
from buyerlens.operators.joins import lookup_join
from buyerlens.operators.ranking import value_distribution
from buyerlens.sources.workspace import checkpoint, create_local_dataframe

# Values that are equal after rounding to this many decimals are ranked as ties.
_RANK_DECIMALS = 6
_PAIRS_SCHEMA = "feature_a string, feature_b string, pearson double, spearman double"


def feature_correlations(features: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations per numeric feature pair; null if one is constant."""
    if features.count() > 1:
        matrices = np.clip(
            [_pearson(features), _pearson(checkpoint(_mean_ranks(features)))], -1, 1
        )
    else:
        matrices = np.full((2, len(NUMERIC_FEATURES), len(NUMERIC_FEATURES)), np.nan)
    rows = [
        (
            name_a,
            name_b,
            *[None if np.isnan(value) else value for value in matrices[:, a, b]],
        )
        for (a, name_a), (b, name_b) in combinations(enumerate(NUMERIC_FEATURES), 2)
    ]
    return create_local_dataframe(features.sparkSession, rows, _PAIRS_SCHEMA)


def _pearson(df: DataFrame) -> np.ndarray:
    vectors = df.select(array_to_vector(array(*NUMERIC_FEATURES)).alias("values"))
    return Correlation.corr(vectors, "values").first()[0].toArray()


def _mean_ranks(features: DataFrame) -> DataFrame:
    """Replace each value with its rank, assigning ties their mean rank.

    MLlib's Spearman correlation sends all ties of a value to one task. Sorting only distinct values
    avoids that skew, so a flag that most customers share costs no more than any other feature.
    """
    rounded = features.select(
        *FEATURE_KEY,
        *[
            F.round(name, _RANK_DECIMALS).cast("double").alias(name)
            for name in NUMERIC_FEATURES
        ],
    )
    mean_ranks = value_distribution(rounded, NUMERIC_FEATURES).select(
        "feature",
        "value",
        (col("n_up_to") - (col("n_equal") - 1) / 2).alias("mean_rank"),
    )
    unpivoted = rounded.unpivot(
        list(FEATURE_KEY), list(NUMERIC_FEATURES), "feature", "value"
    )
    ranks = [
        F.max(when(col("feature") == name, col("mean_rank"))).alias(name)
        for name in NUMERIC_FEATURES
    ]
    return (
        lookup_join(unpivoted, mean_ranks, ["feature", "value"])
        .groupBy(*FEATURE_KEY)
        .agg(*ranks)
    )
