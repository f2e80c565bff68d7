"""Test customer features against hand-computed values and the encoding against an MLlib pipeline."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql.functions import lit

from buyerlens.models.encoding import Encoding
from buyerlens.operators.cleaning import clean_lines
from buyerlens.operators.customers import customer_rfm
from buyerlens.operators.features import NUMERIC_FEATURES, customer_features
from buyerlens.plans import inputs
from tests.shops import InvoiceLine
from tests.support import assert_same_rows, create_raw_lines_df

LINES = [
    InvoiceLine("1", "A", quantity=2, invoice_date="1/1/24 23:59"),
    InvoiceLine("1", "B", invoice_date="1/1/24 23:59", country="Southland"),
    InvoiceLine("2", "A", invoice_date="1/7/24 0:01"),
    InvoiceLine("2", "A", invoice_date="1/9/24 0:00", customer_id=8),
]


@pytest.fixture(scope="module")
def sales(spark):
    return clean_lines(create_raw_lines_df(spark, LINES))


def test_each_country_row_has_customer_level_metrics(sales):
    features = customer_features(sales, n_leading=1)
    southland_row = features.filter("country = 'Southland'").first()
    assert features.count() == 3
    assert southland_row.asDict() == {
        "customer_id": "7",
        "first_purchase": datetime(2024, 1, 1, 23, 59),
        "last_purchase": datetime(2024, 1, 7, 0, 1),
        "recency": 2,
        "frequency": 2,
        "monetary": 10.0,
        "product_diversity": 2,
        "total_quantity": 4,
        "tenure": 6,
        "last_purchase_day_of_week": 1,
        "last_purchase_hour": 0,
        "log_recency": pytest.approx(math.log(3)),
        "log_frequency": pytest.approx(math.log(3)),
        "log_monetary": pytest.approx(math.log(11)),
        "log_tenure": pytest.approx(math.log(7)),
        "log_product_diversity": pytest.approx(math.log(3)),
        "log_total_quantity": pytest.approx(math.log(5)),
        "avg_order_value": 5.0,
        "avg_days_between_purchases": 3.0,
        "is_returning": 1,
        "country": "Southland",
        "country_group": "Other",
    }


def test_null_country_defaults_to_unknown(sales):
    features = customer_features(sales.withColumn("country", lit(None).cast("string")))
    actual = features.select("customer_id", "country", "tenure").collect()
    assert_same_rows(actual, [("7", "Unknown", 6), ("8", "Unknown", 1)])


def test_rfm_excludes_sales_after_as_of_date(sales):
    rfm = customer_rfm(sales, as_of=date(2024, 1, 5))
    assert_same_rows(
        rfm.select("customer_id", "recency", "frequency").collect(), [("7", 4, 1)]
    )


def test_invalid_country_mode_raises(sales):
    with pytest.raises(ValueError, match="country_mode"):
        customer_features(sales, country_mode="first")


def test_unseen_country_group_encodes_as_zeros(spark, sales, tmp_path):
    features = customer_features(sales)
    Encoding.fit(features).save(spark, str(tmp_path))
    encoding = Encoding.load(spark, str(tmp_path))
    unseen_row = encoding.encode(features.withColumn("country", lit("Newland"))).first()
    assert encoding.groups == ["Northland", "Southland"]
    assert (unseen_row.country_group, unseen_row.vector[11:]) == ("Other", [0, 0])


def test_feature_vectors_match_mllib_pipeline(spark, data_dirs):
    features = inputs.features(spark, data_dirs["small"])
    stages = [
        StringIndexer(
            inputCol="country_group", outputCol="index", handleInvalid="keep"
        ),
        OneHotEncoder(inputCol="index", outputCol="flags"),
        VectorAssembler(inputCols=[*NUMERIC_FEATURES, "flags"], outputCol="assembled"),
        StandardScaler(inputCol="assembled", outputCol="scaled"),
    ]
    encoded = Encoding.fit(features).encode(features)
    for row in Pipeline(stages=stages).fit(features).transform(encoded).collect():
        np.testing.assert_allclose(row.vector, row.scaled.toArray())
