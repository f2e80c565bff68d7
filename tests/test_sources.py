"""Test file and table I/O: round trips, interrupted writes and the checkpoint directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, substring_index

from buyerlens.operators.cleaning import clean_lines
from buyerlens.operators.csv_records import HEADER
from buyerlens.schemas import SALES_COLUMNS, SEGMENTS
from buyerlens.sources import segment_files
from buyerlens.sources.invoice_csv import read_by_header, read_invoice_csv
from buyerlens.sources.keyed_table import KeyedTable
from buyerlens.sources.sales_table import read_external_sales, read_sales, write_sales
from buyerlens.sources.workspace import (
    TooManyRows,
    checkpoint,
    collect_at_most,
    create_local_dataframe,
    shared_folder,
)
from tests.shops import EDGE_CASE_NAMES, InvoiceLine
from tests.support import (
    assert_same_rows,
    parametrize_results,
    create_raw_lines_df,
    settings,
)

KEY_VALUE_SCHEMA = "key int, value string"


@pytest.mark.parametrize(
    "header", [HEADER, "", "1,A,reads as a record,0,1/1/24 1:00,1.5,7,X"]
)
def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, header):
    # Each synthetic line contains its own line number. Every third line is malformed.
    def make_line(line_no):
        return (
            f'1,A,"a, ""b""",{line_no},1/1/24 1:00,1.5,7,X'
            if line_no % 3
            else f"cut,{line_no}"
        )

    line_numbers = range(2, 400)
    (tmp_path / "large.csv").write_text(
        "\r\n".join([header, *map(make_line, line_numbers)])
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1500}):
        parsed = read_invoice_csv(spark, str(tmp_path))
    assert_same_rows(
        parsed.records.select("quantity", "description").collect(),
        [(line_no, 'a, "b"') for line_no in line_numbers if line_no % 3],
    )
    assert_same_rows(
        parsed.quarantine().drop("source_file").collect(),
        [
            (line_no, make_line(line_no), "malformed")
            for line_no in line_numbers
            if not line_no % 3
        ],
    )


def test_classifies_headers_and_maps_columns_by_name(spark, tmp_path):
    # Each synthetic file contains 50 copies of the same record and one malformed line.
    record = ["1", "A", '"Mug, tall"', "2", "3/7/24 9:05", "5", "7", "X"]
    typed_record = ("1", "A", "Mug, tall", 2, "3/7/24 9:05", 5.0, 7, "X")
    column_names = HEADER.upper().split(",")
    layouts = {
        "standard": range(8),
        "swapped": (0, 1, 2, 5, 4, 3, 6, 7),
        "rotated": range(-1, 7),
    }
    for name, column_order in {**layouts, "missing": range(8)}.items():
        header = ",".join(f'"{column_names[i]}"' for i in column_order)
        lines = [header][: name in layouts] + [
            ",".join(record[i] for i in column_order)
        ] * 50
        (tmp_path / name).write_text(
            "\ufeff" + "\n".join([*lines, "cut"]), encoding="utf-8"
        )
    (tmp_path / "empty file").touch()
    header_kinds = {
        "standard": "standard",
        "swapped": "reordered",
        "rotated": "reordered",
    }
    header_kinds["missing"] = "missing"

    def collect_with_filename(df, *columns):
        return df.select(substring_index("source_file", "/", -1), *columns).collect()

    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        by_name = read_by_header(spark, str(tmp_path))
        by_position = read_invoice_csv(spark, str(tmp_path))
    assert_same_rows(
        collect_with_filename(by_position.headers, "header_kind"), header_kinds.items()
    )
    assert_same_rows(
        collect_with_filename(by_name.headers, "header_kind"),
        [*header_kinds.items(), ("empty%20file", "missing")],
    )
    assert (
        dict(collect_with_filename(by_name.headers, "column_order"))["rotated"][0]
        == "country"
    )
    assert_same_rows(
        collect_with_filename(by_name.records, *by_name.records.columns[1:]),
        [
            (name, line_no + (name in layouts), kind, *typed_record)
            for name, kind in header_kinds.items()
            for line_no in range(1, 51)
        ],
    )
    assert_same_rows(
        collect_with_filename(by_name.quarantine(), "line_no"),
        [(name, 51 + (name in layouts)) for name in header_kinds],
    )


@parametrize_results("read_sales_csv", "worked")
def test_invalid_archived_lines_are_quarantined(spark, result):
    assert_same_rows(
        spark.read.parquet(str(result.output)).collect(),
        [(1, 4, "1,A,,1.5,soon,2,,North", "mistyped"), (1, 5, "1,A,cut", "malformed")],
    )


def test_segment_exports_round_trip_edge_case_values(spark, tmp_path):
    names = [*EDGE_CASE_NAMES, "\0", "nul\0inside", "\ufeff", '""', "\n", "\t"]
    rows = [
        (f"00{i}", i, 2**40, 0.1 * 10**i, name, i % 3) for i, name in enumerate(names)
    ]
    segments = create_local_dataframe(spark, rows, SEGMENTS)
    segment_files.write_segments(segments, f"{tmp_path}/csv")
    segment_files.write_segments(segments, f"{tmp_path}/parquet", "parquet")
    assert sorted(
        segment_files.read_segments(spark, f"{tmp_path}/csv").collect()
    ) == sorted(rows)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/parquet").collect(), rows)


def test_csv_overwrite_removes_stale_cluster_partitions(spark, tmp_path):
    members = spark.range(6).withColumn("prediction", col("id") % 3)
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        segment_files.write_csv(members, str(tmp_path), ["prediction"])
        segment_files.write_csv(
            members.filter("prediction = 1"), str(tmp_path), ["prediction"]
        )
    assert [folder.name for folder in tmp_path.glob("prediction=*")] == ["prediction=1"]


@pytest.mark.parametrize("run_dates", [None, [date(2023, 1, 1)]])
def test_missing_export_error_includes_path(spark, tmp_path, run_dates):
    with pytest.raises(segment_files.MissingExport, match=tmp_path.name):
        segment_files.read_runs(spark, str(tmp_path), run_dates)


def test_sales_round_trip_through_internal_and_external_tables(spark, tmp_path):
    sales = clean_lines(
        create_raw_lines_df(
            spark, [InvoiceLine(), InvoiceLine(invoice_date="4/1/24 0:00")]
        )
    )
    write_sales(sales, f"{tmp_path}/own")
    assert_same_rows(read_sales(spark, f"{tmp_path}/own").collect(), sales.collect())

    sales.withColumnRenamed("customer_id", "Buyer").write.parquet(f"{tmp_path}/foreign")
    external_sales = read_external_sales(
        spark, f"{tmp_path}/foreign", {"customer_id": "Buyer"}
    )
    assert_same_rows(external_sales.collect(), sales.select(*SALES_COLUMNS).collect())


def test_upserts_match_dict_updates_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], snapshot_every=2
    )
    expected = {}
    assert table.read().isEmpty()
    for step in range(4):
        changes = {step: "new", step // 2: f"changed in step {step}"}
        table.upsert(create_local_dataframe(spark, changes.items(), KEY_VALUE_SCHEMA))
        expected |= changes
        assert_same_rows(table.read().collect(), expected.items())
    assert table.superseded() == sorted(map(str, tmp_path.iterdir()))[:2]


def test_versioned_upsert_is_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    for value in ("first", "replayed"):
        table.upsert(
            create_local_dataframe(spark, [(1, value)], KEY_VALUE_SCHEMA), version=0
        )
    assert_same_rows(table.read().collect(), [(1, "first")])


def test_uncommitted_write_preserves_previous_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.replace(create_local_dataframe(spark, [(1, "kept")], KEY_VALUE_SCHEMA))
    table.replace(
        create_local_dataframe(spark, [(1, "half written")], KEY_VALUE_SCHEMA)
    )
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert_same_rows(table.read().collect(), [(1, "kept")])
    table.upsert(create_local_dataframe(spark, [(2, "added")], KEY_VALUE_SCHEMA))
    assert_same_rows(table.read().collect(), [(1, "kept"), (2, "added")])


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rules")) == 3
    with pytest.raises(TooManyRows, match="at most 3 rules"):
        collect_at_most(spark.range(4), 3, "rules")


def test_checkpoints_are_written_to_shared_folder(spark):
    checkpoint_dir = Path(urlparse(shared_folder(spark)).path)
    existing_files = set(checkpoint_dir.glob("rdd-*/part-*"))
    df = checkpoint(spark.range(4, numPartitions=2))
    assert (
        len(set(checkpoint_dir.glob("rdd-*/part-*")) - existing_files) == 2
        and df.count() == 4
    )
    assert urlparse(spark.conf.get("spark.checkpoint.dir", "")).path in str(
        checkpoint_dir
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
