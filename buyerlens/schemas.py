"""Schemas for the tables that the library reads and writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaMismatch(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def _schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


RAW_LINES = _schema(
    invoice_no=StringType(),
    stock_code=StringType(),
    description=StringType(),
    quantity=IntegerType(),
    invoice_date=StringType(),
    unit_price=DoubleType(),
    customer_id=LongType(),
    country=StringType(),
)

FEED = _schema(
    _schema(message_id=LongType(), received_at=TimestampNTZType()), RAW_LINES
)

CSV_LINES = _schema(file_id=LongType(), line_no=LongType(), raw_text=StringType())

SALES = _schema(
    invoice_no=StringType(),
    stock_code=StringType(),
    description=StringType(),
    quantity=IntegerType(),
    invoice_date=TimestampNTZType(),
    unit_price=DoubleType(),
    customer_id=StringType(),
    country=StringType(),
    total_amount=DecimalType(18, 2),
    month_year=StringType(),
)

# line_id identifies a sale's raw source line, so redelivered lines can be deduplicated later.
STORED_SALES = _schema(SALES, line_id=BinaryType())

_SEGMENT_FIGURES = _schema(
    recency=IntegerType(),
    frequency=LongType(),
    monetary=DoubleType(),
    country_group=StringType(),
    prediction=IntegerType(),
)

SEGMENTS = _schema(_schema(customer_id=StringType()), _SEGMENT_FIGURES)

SEGMENT_EXPORTS = _schema(
    _schema(customer_id=LongType()), _SEGMENT_FIGURES, run_date=DateType()
)

MAP_POINTS = _schema(prediction=IntegerType(), x=DoubleType(), y=DoubleType())
SCORE_CURVE = _schema(k=LongType(), silhouette=DoubleType())

RUN_MAP_POINTS = _schema(_schema(run_date=DateType()), MAP_POINTS)
RUN_SCORES = _schema(_schema(run_date=DateType()), SCORE_CURVE)

MIXTURES = _schema(
    k=LongType(),
    component=LongType(),
    weight=DoubleType(),
    centre=ArrayType(DoubleType()),
    covariance=ArrayType(DoubleType()),
)

PERSONA_RULES = _schema(
    rule_order=LongType(),
    persona=StringType(),
    min_recency_score=DoubleType(),
    max_recency_score=DoubleType(),
    min_frequency_score=DoubleType(),
    max_frequency_score=DoubleType(),
    min_monetary_score=DoubleType(),
    max_monetary_score=DoubleType(),
)

RAW_COLUMNS = tuple(RAW_LINES.names)
SALES_COLUMNS = tuple(SALES.names)
RFM_MEASURES = ("recency", "frequency", "monetary")


def require_schema(
    df: DataFrame, expected_schema: StructType, source: str
) -> DataFrame:
    """Validate column names and types and return ``df``. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"{source}: " + "; ".join(mismatches))
    return df
