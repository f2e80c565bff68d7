"""Tests for the corpus operators' CLI."""

from buyerlens.llm.__main__ import main
from buyerlens.llm.warc import read_index


def test_command_accepts_query_options(spark, data_dirs, tmp_path):
    result_path = f"{tmp_path}/result"
    archive_path = f"{tmp_path}/archive"
    main(["warc_round_trip", data_dirs["small"], result_path, "--output", archive_path])
    assert (
        spark.read.parquet(result_path).count()
        == read_index(spark, archive_path).count()
        > 0
    )
