"""Fuzz parsing and rounding with random and corrupted values, using plain Python as a reference."""

import csv
import random
import re
import string
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import col

from buyerlens.functions.dates import parse_timestamp
from buyerlens.functions.money import line_total
from buyerlens.functions.text import normalise_text
from buyerlens.operators.csv_records import parse_records
from buyerlens.schemas import RAW_COLUMNS
from buyerlens.sources.workspace import create_local_dataframe

N_VALUES = 5000


def corrupt_text(rng, text, noise_chars):
    for _ in range(rng.choice([0, 1, 1, 2])):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos] + rng.choice(["", *noise_chars]) + text[pos + rng.randrange(2) :]
        )
    return text


def reference_parse_timestamp(text):
    fields = re.fullmatch(r"(\d\d?)/(\d\d?)/(\d\d) (\d\d?):(\d\d)", text, re.ASCII)
    if not fields:
        return None
    month, day, year, hour, minute = map(int, fields.groups())
    try:
        return datetime(2000 + year, month, day, hour, minute)
    except ValueError:
        return None


def reference_parse_record(text):
    try:
        [fields] = csv.reader([text], strict=True)
    except csv.Error:
        return "malformed"
    if len(fields) != len(RAW_COLUMNS):
        return "malformed"
    record = {name: field or None for name, field in zip(RAW_COLUMNS, fields)}
    for name, field_type in {
        "quantity": int,
        "unit_price": float,
        "customer_id": int,
    }.items():
        pattern = r"[+-]?\d+(\.\d+)?" if field_type is float else r"[+-]?\d+"
        if record[name] is not None:
            if not re.fullmatch(pattern, record[name]):
                return "mistyped"
            record[name] = field_type(record[name])
    return record


def test_parse_timestamp_matches_reference(spark):
    rng = random.Random(1)
    fields = [map(rng.randrange, (14, 33, 100, 25, 61)) for _ in range(N_VALUES)]
    texts = [
        (corrupt_text(rng, "{}/{}/{:02} {}:{:02}".format(*row), "0/: -TZ\n"),)
        for row in fields
    ]
    parsed = (
        create_local_dataframe(spark, texts, "text string")
        .select("text", parse_timestamp("text"))
        .collect()
    )
    assert dict(parsed) == {text: reference_parse_timestamp(text) for (text,) in texts}


def test_line_total_matches_decimal_rounding(spark):
    rng = random.Random(2)
    lines = [
        (
            rng.randrange(1, 10 ** rng.randint(1, 9)),
            round(10 ** rng.uniform(-7, 6), decimals),
        )
        for decimals in rng.choices([2, 3, 6, 7, 8, 17], k=N_VALUES)
    ]
    df = create_local_dataframe(spark, lines, "quantity int, price double")
    totals = df.withColumn("total", line_total(col("quantity"), col("price")))
    for quantity, price, total in totals.collect():
        exact_total = quantity * Decimal(repr(price)).quantize(
            Decimal("1e-6"), ROUND_HALF_UP
        )
        assert total == exact_total.quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_normalise_text_matches_reference(spark):
    rng = random.Random(3)
    allowed_chars = string.ascii_lowercase + string.digits + " "
    alphabet = "aZ09   \t\n\r$\\-ßÉΣ\u0130\u0131\u212a\u00a0\u2028\U0001f600\0"
    texts = [
        ("".join(rng.choices(alphabet, k=rng.randrange(9))),) for _ in range(N_VALUES)
    ]
    df = create_local_dataframe(spark, texts, "text string")
    for text, normalised in df.select("text", normalise_text("text")).collect():
        assert normalised == "".join(
            char for char in text.strip(" ").lower() if char in allowed_chars
        )


def test_parse_records_matches_reference(spark):
    rng = random.Random(4)
    valid_records = [
        '1,"A","a, ""b""",12,1/1/24 1:00,"1.50",7,""',
        "1,A,plain,-3,,0.5,,X",
    ]
    texts = [
        (corrupt_text(rng, rng.choice(valid_records), '""",,. +\\e'),)
        for _ in range(N_VALUES)
    ]
    for row in parse_records(
        create_local_dataframe(spark, texts, "raw_text string")
    ).collect():
        record = {name: row[name] for name in RAW_COLUMNS}
        assert (
            record if row.line_class == "good" else row.line_class
        ) == reference_parse_record(row.raw_text)
