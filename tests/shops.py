"""Small test datasets. All names and corrupted values are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from buyerlens.operators.csv_records import HEADER
from buyerlens.sources.tables import TABLE_SCHEMAS

NAN, INF = float("nan"), float("inf")
FIRST_RUN = date(2023, 1, 1)
SECOND_RUN = date(2023, 7, 1)
JANUARY_END = date(2024, 1, 31)
JUNE_END = date(2024, 6, 30)

SCHEMAS = {name: to_arrow_schema(schema) for name, schema in TABLE_SCHEMAS.items()} | {
    "lineitem": pa.schema(
        dict.fromkeys(["l_orderkey", "l_partkey"], pa.int64())
        | dict.fromkeys(["l_quantity", "l_extendedprice", "l_discount"], pa.float64())
    ),
    "orders": pa.schema(
        {
            "o_orderkey": pa.int64(),
            "o_custkey": pa.int64(),
            "o_orderdate": pa.timestamp("us"),
        }
    ),
    "customer": pa.schema({"c_custkey": pa.int64(), "c_nationkey": pa.int32()}),
    "nation": pa.schema({"n_nationkey": pa.int32(), "n_name": pa.string()}),
}

# The last two sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_NAMES = [
    "",
    " ",
    "Other",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "it's",
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "#remark",
    "null",
    "Žemë",
    "\uff5e",
    "\U0001f600",
]

EDGE_CASE_DESCRIPTIONS = [
    None,
    "",
    "   ",
    "NaN",
    "???",
    "  # Tea-Light! ",
    "\tTab\n",
    "\u00a0hard space\u00a0",
    "\u0130stanbul \u212aelvin CRÈME",
    "\U0001f600wide\U0001f600\U0001f600 ends\U0001f600",
    "long note " * 700 + "end",
]

EDGE_CASE_DATES = [
    None,
    "",
    "pending",
    "03/07/24 09:05",
    "2/29/24 23:59",
    "2/29/23 1:00",
    "2/30/24 1:00",
    "13/1/24 1:00",
    "0/1/24 1:00",
    "3/10/24 2:30",
    "1/1/24 24:00",
    "1/1/24 1:60",
    "1/1/24 1:5",
    "1/1/24",
    "1/1/24 1:00:00",
    " 1/1/24 1:00",
    "1/1/24 1:00 ",
    "1/1/24 1:00\n",
    "\u0661/1/24 1:00",
    "1/1/2024 1:00",
    "1/1/0000 1:00",
    "2024-03-10 02:30:00",
    "2024-3-10 02:30:00",
    "2024-06-30 23:59:60",
]

EDGE_CASE_PRICES = [
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -1.5,
    4e-7,
    0.004,
    0.0049996,
    0.005,
    1.005,
    1e16,
    1e300,
]
EDGE_CASE_QUANTITIES = [None, 0, -1, -(2**31), 60_000]

EDGE_CASE_CSV_LINES = [
    "",
    "   ",
    "\t",
    HEADER,
    ",,,,,,,",
    '"","","","","","","",""',
    "1,A,cut short,1",
    "1,A,extra,1,1/1/24 1:00,1.0,7,X,field",
    '1,A,"unclosed,1,1/1/24 1:00,1.0,7,X',
    '1,A,"closed"early,1,1/1/24 1:00,1.0,7,X',
    '1,A,"a, ""b"" and ,"",",1,1/1/24 1:00,1.0,7,X',
    '1,A,7" ruler,1,1/1/24 1:00,1.0,7,X',
    '1,A, "padded",1,1/1/24 1:00,1.0,7, X ',
    '1,A,"ends in \\",1,1/1/24 1:00,1.0,7,X',
    '1,A,"""",1,1/1/24 1:00,1.0,7,X',
    '"1","A","same","+01","1/1/24 1:00","1.00","007","X"',
    "1,A,same,1,1/1/24 1:00,1,7,X",
    "1,A,$1 \\1 \u2028 \x85,1,1/1/24 1:00,1,7,X",
    '1,A,"' + 'many "" quotes ' * 5000 + '",1,1/1/24 1:00,1,7,X',
    *[f"1,A,d,{text},1/1/24 1:00,1.0,7,X" for text in ("6 pcs", " 1", "1.0", "\u0661")],
    *[f"1,A,d,{quantity},1/1/24 1:00,1.0,7,X" for quantity in (2**31, -(2**31))],
    *[
        f"1,A,d,1,1/1/24 1:00,{text},7,X"
        for text in ('"1,5"', "1e3", "NaN", ".5", "5.", "-0.25")
    ],
    *[
        f"1,A,d,1,1/1/24 1:00,1.0,{text},X"
        for text in ("guest", "7.0", 2**63, 2**63 - 1, "-")
    ],
]

PERSONA_RULES = [
    (30, "Dormant", None, 0.25, None, 0.5, None, None),
    (10, "Champions", 0.5, None, 0.75, None, 0.75, None),
    (20, "Regulars", None, None, 0.5, 1.0, None, None),
]


class InvoiceLine(NamedTuple):
    """A raw invoice line with valid defaults that tests can override."""

    invoice_no: str | None = "1"
    stock_code: str | None = "A"
    description: str | None = "Mug"
    quantity: int | None = 1
    invoice_date: str | None = "3/7/24 9:05"
    unit_price: float | None = 2.5
    customer_id: int | None = 7
    country: str | None = "Northland"


def format_invoice_date(timestamp: datetime) -> str:
    """Format a timestamp as a raw invoice date (``M/d/yy H:mm``)."""
    return f"{timestamp.month}/{timestamp.day}/{timestamp:%y} {timestamp.hour}:{timestamp:%M}"


def write_table(path: Path, table_name: str, rows: Sequence[Sequence]) -> str:
    """Write rows to a Parquet file using the schema of ``table_name``."""
    schema = SCHEMAS[table_name]
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return str(path)


def write_dataset(data_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write a dataset. Omitted tables are empty, except mixtures and rules, which have defaults."""
    tables = {
        "saved_mixtures": _generate_mixtures(),
        "persona_rules": PERSONA_RULES,
        **tables,
    }
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_all_datasets(base_dir: Path) -> dict[str, str]:
    """Write the edge-case, worked-example, single-sale and empty datasets; return paths by name."""
    datasets = {
        "awkward": build_edge_case_dataset(),
        "worked": build_worked_example_dataset(),
        "single": build_single_sale_dataset(),
        "empty": {},
    }
    return {
        name: write_dataset(base_dir / name, tables)
        for name, tables in datasets.items()
    }


def build_single_sale_dataset() -> dict[str, list]:
    """Build a zero-variance dataset with one row per table."""
    return {
        "invoice_lines": [InvoiceLine()],
        "invoice_feed": [
            (1, datetime(2025, 1, 1), *InvoiceLine(customer_id=8, country="Elsewhere"))
        ],
        "csv_lines": [(1, 1, HEADER)],
        "segment_exports": [(5, 0, 1, 2.5, "Northland", 0, date(2023, 1, 1))],
    }


def build_worked_example_dataset() -> dict[str, list]:
    """Build a hand-checkable dataset with ties, duplicates, nulls and months without sales."""
    record = "3000000000,A,,1,1/1/24 9:00,2.5,9,North"
    files = {
        1: [
            "\ufeff" + HEADER,
            record,
            " ",
            "1,A,,1.5,soon,2,,North",
            "1,A,cut",
            record,
        ],
        2: [HEADER.lower()],
    }
    return {
        "invoice_lines": [
            *[InvoiceLine("1", "A", "Mug", 1, "1/1/24 9:00", 10.0, 9, "North")] * 2,
            InvoiceLine("1", "B", "Cup", 1, "1/1/24 10:00", 30.0, 9, "North"),
            InvoiceLine("2", "A", "Jug", 2, "1/11/24 9:00", 10.0, 9, "South"),
            InvoiceLine("3", "A", "?", 6, "1/1/24 9:30", 10.0, 10, "North"),
            InvoiceLine("4", "B", "CUP", 1, "1/31/24 23:59", 10.0, 11, "South"),
            InvoiceLine("5", "C", "!", 1, "6/2/24 0:00", 10.0, 11, "South"),
            InvoiceLine("6", "B", "Cup", 1, "6/2/24 12:00", 10.0, 11, "South"),
            InvoiceLine("7", "B", "Bowl", 5, "6/1/24 8:00", 10.0, 12, "north"),
            *[InvoiceLine("C8", "A", "Mug", -1, "1/2/24 9:00", 10.0, 9, "South")] * 2,
            InvoiceLine("C9", "A", "Mug", -3, "1/2/24 9:00", 10.0, 13, "North"),
            InvoiceLine("10", "A", "Mug", 1, " 1/5/2024 7:00", 10.0, 14, None),
            InvoiceLine(
                "11", "A", "Mug", 1, "2024-03-10 02:30:00", 10.0, None, "North"
            ),
            InvoiceLine("12", "A", "Mug", 1, "2/30/24 1:00", 10.0, 15, "North"),
        ],
        "csv_lines": [
            (file_id, *line)
            for file_id in files
            for line in enumerate(files[file_id], start=1)
        ],
        "segment_exports": [
            (9, 7, 1, 10.0, "North", 0, FIRST_RUN),
            (10, 7, 1, 30.0, "North", 0, FIRST_RUN),
            (11, 1, 3, 20.0, "South", 1, FIRST_RUN),
            (20, 3, 3, 20.0, "North", 1, FIRST_RUN),
            (9, 0, 1, 5.0, "North", 0, SECOND_RUN),
            (9, 0, 1, 5.0, "South", 1, SECOND_RUN),
            *[(10, 15, 1, 5.0, "North", 1, SECOND_RUN)] * 2,
            (11, 1, 1, 5.0, "South", 0, SECOND_RUN),
            (21, 1, 1, 5.0, "North", 0, SECOND_RUN),
        ],
        "run_map_points": [
            *[(FIRST_RUN, 0, x, 5.0) for x in (0.0, 49.0, 50.0)],
            *[(FIRST_RUN, 1, 900.0, y) for y in (None, NAN, INF)],
        ],
        "run_scores": [
            (FIRST_RUN, *score) for score in enumerate([NAN, 0.5, 0.5, None, INF], 3)
        ],
        "saved_mixtures": [
            (
                k,
                component,
                1 / k,
                [100.0 * (component > 1), 0, 0],
                np.eye(3).ravel().tolist(),
            )
            for k in range(3, 9)
            for component in range(k)
        ],
    }


def build_edge_case_dataset() -> dict[str, list]:
    """Build a small dataset with malformed values, ties, customer skew and many duplicates."""
    rng = random.Random(1)
    history = _generate_invoice_history(rng)
    return {
        "invoice_lines": history,
        "invoice_feed": _generate_feed(rng, history),
        "csv_lines": _generate_csv_lines(),
        "segment_exports": _generate_exports(rng),
        **_generate_order_tables(rng),
        **_generate_chart_tables(rng),
    }


def _generate_invoice_lines(
    rng: random.Random,
    max_invoices: int,
    start: datetime,
    days: int,
    customer_ids: range,
) -> list[InvoiceLine]:
    lines = []
    for _ in range(max_invoices):
        customer_id = 1 if rng.random() < 0.3 else rng.choice(customer_ids)
        timestamp = start + timedelta(
            days=rng.randrange(days), minutes=rng.randrange(1440)
        )
        if timestamp.month == 5:
            continue
        invoice = InvoiceLine(
            invoice_no=str(rng.randrange(5000)),
            invoice_date=format_invoice_date(timestamp),
            customer_id=customer_id,
            country="Northland" if rng.random() < 0.85 else rng.choice(EDGE_CASE_NAMES),
        )
        for _ in range(rng.choice([1, 2, 3, 5, 12])):
            product = int(rng.paretovariate(0.5)) % 150
            descriptions = [f"Item {product}", f"ITEM-{product}", "?", None][
                : 3 + product % 2
            ]
            line = invoice._replace(
                stock_code=f"P{product}" + rng.choice([""] * 20 + [" ", "a"]),
                description=rng.choice(descriptions),
                quantity=rng.choice([1, 1, 2, 6, 24]),
                unit_price=round(0.39 + product * 0.125, 3),
            )
            lines.append(line)
            if rng.random() < 0.08:
                return_date = format_invoice_date(
                    timestamp + timedelta(hours=rng.choice([-30, 0, 2, 200]))
                )
                return_no = f"C{len(lines)}"
                lines.append(
                    line._replace(
                        invoice_no=return_no, quantity=-1, invoice_date=return_date
                    )
                )
    return lines


def _generate_invoice_history(rng: random.Random) -> list[InvoiceLine]:
    lines = _generate_invoice_lines(rng, 900, datetime(2024, 1, 1), 360, range(2, 260))
    lines += [
        InvoiceLine(description=text, stock_code="odd")
        for text in EDGE_CASE_DESCRIPTIONS
    ]
    lines += [
        InvoiceLine("1", "nameless", description=None),
        InvoiceLine("1", "symbols", description="!"),
    ]
    lines += [InvoiceLine(invoice_date=text) for text in EDGE_CASE_DATES]
    lines += [
        InvoiceLine(unit_price=price, customer_id=300 + i)
        for i, price in enumerate(EDGE_CASE_PRICES)
    ] * 2
    lines += [
        InvoiceLine(quantity=quantity, customer_id=320)
        for quantity in EDGE_CASE_QUANTITIES
    ]
    lines += [InvoiceLine(**{field: None}) for field in InvoiceLine._fields] * 2
    lines += [
        InvoiceLine(customer_id=customer_id)
        for customer_id in (-5, 0, 2**63 - 1, *range(990, 1010))
    ]
    lines += [
        InvoiceLine(customer_id=330, country=None),
        InvoiceLine("", "", customer_id=331),
    ]
    lines += [
        InvoiceLine(str(i), name, customer_id=332)
        for name in EDGE_CASE_NAMES
        for i in range(3)
    ]
    lines += [
        InvoiceLine("all", f"P{product}", customer_id=1) for product in range(150)
    ]
    lines += [lines[0]] * (len(lines) // 2)
    rng.shuffle(lines)
    return lines


def _generate_feed(rng: random.Random, history: Sequence[InvoiceLine]) -> list[tuple]:
    start = datetime(2025, 1, 25)
    lines = _generate_invoice_lines(rng, 120, start, 14, range(200, 290)) + rng.sample(
        history, 150
    )
    lines += [
        InvoiceLine(country="Newland", customer_id=customer_id)
        for customer_id in (7, 2000)
    ]
    lines += rng.sample(lines, 150)
    messages = [
        (start + timedelta(minutes=rng.randrange(20_000)), *line) for line in lines
    ]
    sale = InvoiceLine(invoice_date="3/7/25 2:30")
    messages += [
        (datetime(2025, 3, 9, 2, 30), *sale),
        (datetime(2025, 3, 9, 2, 30, 0, 1), *sale._replace(quantity=2)),
    ]
    rows = [(message_id, *message) for message_id, message in enumerate(messages)]
    return rows + rng.sample(rows, 40) + rows[:1] * 200


def _generate_csv_lines() -> list[tuple]:
    record = "2,B,Plain,3,2/1/24 10:00,1.25,9,Northland"
    files = {
        1: [HEADER, *EDGE_CASE_CSV_LINES],
        2: ["\ufeff" + HEADER, record, record],
        3: [HEADER.lower(), record, "3000000000,B,,,,7,9.0,"],
        4: [HEADER],
        -5: [record, "4,B,No units,,2/1/24 10:00,1.25,,Northland"],
    }
    rows = [
        (file_id, *line)
        for file_id, lines in files.items()
        for line in enumerate(lines, start=1)
    ]
    return [*rows, (6, 2, record), (6, 9, "cut")]


def _generate_exports(rng: random.Random) -> list[tuple]:
    rows = []
    for month, clusters in (
        (1, [0, 1, 2]),
        (3, [0, 2, 5, 7]),
        (9, [0, 1, 2]),
        (11, [0, 1, 2, 3]),
    ):
        for customer_id in rng.sample(range(1, 240), 180):
            frequency = int(rng.paretovariate(1.2))
            recency = rng.randrange(0, 300, 7)
            monetary = round(frequency * rng.uniform(5, 90), 2)
            for group in rng.sample(
                ["Northland", *EDGE_CASE_NAMES], rng.choice([1, 1, 1, 2])
            ):
                default_cluster = clusters[min(frequency, len(clusters)) - 1]
                cluster = (
                    default_cluster if rng.random() < 0.8 else rng.choice(clusters)
                )
                row = (
                    customer_id,
                    recency,
                    frequency,
                    monetary,
                    group,
                    cluster,
                    date(2023, month, 1),
                )
                rows += [row] * rng.choice([1] * 9 + [3])
    single_cluster_rows = [
        (i, 3, 1, 9.5, "Northland", 4, date(2023, 5, 1)) for i in range(1, 30)
    ]
    disjoint_customer_rows = [
        (5000 + i, 11, 2, 0.1, "Other", i % 2, date(2023, 7, 1)) for i in range(21)
    ]
    singleton_cluster_row = (6000, 0, 5000, 1234567.89, "Other", 9, date(2023, 11, 1))
    return [*rows, *single_cluster_rows, *disjoint_customer_rows, singleton_cluster_row]


def _generate_order_tables(rng: random.Random) -> dict[str, list]:
    start = datetime(1999, 1, 1)
    part_keys = [None, *range(9)]
    orders = [
        (key, rng.randrange(12), start + timedelta(hours=key * 41)) for key in range(60)
    ]
    orders += [
        (60, None, datetime(2005, 1, 1)),
        (61, 3, None),
        (99, 3, datetime(2006, 1, 1)),
    ]
    lines = [
        (
            rng.randrange(64),
            rng.choice(part_keys),
            1.0,
            round(rng.uniform(1, 99), 3),
            0.055,
        )
        for _ in range(300)
    ]
    for value in (None, NAN, INF, -1.0, 0.0, 1.0, 1.005, 1e16):
        lines += [
            (1, 1, value, 5.0, 0.1),
            (2, 1, 1.0, value, 0.1),
            (3, 1, 1.0, 5.0, value),
        ]
    return {
        "lineitem": lines + lines[:20],
        "orders": orders,
        "customer": [(key, [0, 1, 7, None][key % 4]) for key in range(10)],
        "nation": [(0, "Northland"), (1, "Southland")],
    }


def _generate_chart_tables(rng: random.Random) -> dict[str, list]:
    def sample_value() -> float | None:
        return (
            rng.choice([None, NAN, INF, -INF])
            if rng.random() < 0.1
            else rng.randrange(9) / 7
        )

    runs = [date(2023, month, 1) for month in (1, 2, 9, 11)]
    return {
        "run_map_points": [
            (run, rng.randrange(5), sample_value(), sample_value()) for run in runs * 80
        ],
        "run_scores": [
            (run, k, sample_value()) for run in runs[1:] for k in range(3, 9)
        ],
    }


def _generate_mixtures() -> list[tuple]:
    rng = np.random.default_rng(2)
    rows = []
    for k in range(3, 9):
        for component, weight in enumerate(rng.dirichlet(np.full(k, 5))):
            factor = rng.normal(0, 0.4, (3, 3))
            covariance = (factor @ factor.T + 0.1 * np.eye(3)).round(5)
            centre = rng.uniform([1, 0.5, 2], [6, 2.5, 7])
            rows.append(
                (k, component, weight, centre.tolist(), covariance.ravel().tolist())
            )
    return rows
