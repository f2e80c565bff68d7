"""A surrogate classifier for a run's model, trained on the labels that the run exported."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, avg, col, concat, count, get, lit

from buyerlens.functions.vectors import rfm_vector

# Enough L2 regularisation to keep the coefficients finite when the clusters are separable.
_PRIOR_WEIGHT = 0.2


def fit_classifier(labelled: DataFrame) -> PipelineModel | None:
    """Fit ``prediction`` on log RFM features and country group. Return ``None`` for empty input."""
    n_rows = labelled.count()
    if not n_rows:
        return None
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="cluster", outputCol="label"),
            StringIndexer(
                inputCol="market", outputCol="market_index", handleInvalid="keep"
            ),
            OneHotEncoder(inputCol="market_index", outputCol="market_flags"),
            VectorAssembler(
                inputCols=["measures", "market_flags"], outputCol="features"
            ),
            LogisticRegression(
                family="multinomial",
                regParam=_PRIOR_WEIGHT / n_rows,
                tol=1e-3,
                predictionCol="learned_index",
            ),
        ]
    )
    return pipeline.fit(
        _with_features(labelled).withColumnRenamed("prediction", "cluster")
    )


def classify(model: PipelineModel | None, customers: DataFrame) -> DataFrame:
    """Add ``learned_prediction`` and its probability, ``confidence``; both are null with no model."""
    if model is None:
        scored = customers
        predicted_cluster = lit(None)
        confidence = lit(None)
    else:
        scored = model.transform(_with_features(customers))
        cluster_labels = list(model.stages[0].labels)
        predicted_cluster = get(lit(cluster_labels), col("learned_index").cast("int"))
        confidence = array_max(vector_to_array(col("probability")))
    return scored.select(
        *customers.columns,
        predicted_cluster.cast("int").alias("learned_prediction"),
        confidence.cast("double").alias("confidence"),
    )


def accuracy_report(classified: DataFrame) -> DataFrame:
    """Return one row with the classified row count and the accuracy against the exported labels."""
    is_correct = (col("learned_prediction") == col("prediction")).cast("int")
    return classified.agg(
        count("*").alias("n_held_out"), avg(is_correct).alias("accuracy")
    )


def _with_features(customers: DataFrame) -> DataFrame:
    # Add a prefix because MLlib rejects the empty string as a category.
    market = concat(lit("in "), "country_group")
    return customers.withColumns(
        {"measures": array_to_vector(rfm_vector()), "market": market}
    )
