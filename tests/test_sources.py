"""Tests for reading inputs and writing results."""

from datetime import date, datetime, timezone
from decimal import Decimal
from functools import partial
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flowlens.operators.aggregates import group_sum
from flowlens.plans.facts import parse_arrivals
from flowlens.sources import running_table
from flowlens.sources.csv_files import scan_csv, scan_csv_typed, csv_sink, publish_csv
from flowlens.sources.filesystem import exists, write_text
from flowlens.sources.inputs import read_table
from flowlens.sources.parquet_files import parquet_sink
from flowlens.sources.running_table import IncrementalTable
from flowlens.sources.schemas import ARRIVALS
from flowlens.sources.workspace import scratch_folder, get_shared_folder
from tests.support import assert_rows_equal, read_csv_rows


def test_csv_schema_inference_handles_byte_order_mark(spark, tmp_path):
    path = tmp_path / "list.csv"
    path.write_text(
        'code,name,n,day\r\nNA,"Chad, the ""Republic""",3,2020-01-02\r\n',
        encoding="utf-8-sig",
    )
    df = scan_csv(spark, str(path))
    assert df.dtypes == [
        ("code", "string"),
        ("name", "string"),
        ("n", "int"),
        ("day", "date"),
    ]
    assert df.collect() == [("NA", 'Chad, the "Republic"', 3, date(2020, 1, 2))]


def test_unclosed_quote_corrupts_only_one_line_unless_multiline_is_enabled(
    spark, tmp_path
):
    path = tmp_path / "rows.csv"
    path.write_text('name,n\n"open,1\nplain,2\nclosed",3\n')
    assert scan_csv(spark, str(path)).collect() == [
        ("open,1", None),
        ("plain", 2),
        ('closed"', 3),
    ]
    assert scan_csv(spark, str(path), multiline=True).collect() == [
        ("open,1\nplain,2\nclosed", 3)
    ]


def test_read_table_applies_csv_options_from_formats_json(foreign_spark, tmp_path):
    # The first hour of this day does not exist in the session's time zone.
    dates = [
        "2022-09-11 00:30:00",
        "2022-09-11 24:00:00",
        " 2022-09-11 01:00:00",
        "2022-09-11",
    ]
    records = "".join(f'"North\nGate",AAA,{day},1\n' for day in dates)
    (tmp_path / "visitor_arrivals.csv").write_text(
        f"poe,country,date,arrivals\n{records}"
    )
    formats_json = '{"visitor_arrivals": {"date_layout": "yyyy-MM-dd HH:mm:ss", "multiline": true}}'
    (tmp_path / "formats.json").write_text(formats_json)
    expected_dates = ["2022-09-11", *dates[1:3], "2022-09-11 (not yyyy-MM-dd HH:mm:ss)"]
    arrivals_df = read_table(foreign_spark, str(tmp_path), ARRIVALS)
    assert_rows_equal(
        arrivals_df.select("poe", "date"),
        [("North\nGate", day) for day in expected_dates],
    )


def test_missing_csv_raises_only_if_required(spark, tmp_path):
    assert scan_csv(spark, str(tmp_path / "absent.csv"), required=False) is None
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        scan_csv(spark, str(tmp_path / "absent.csv"))


def test_declared_types_are_matched_by_header_name(spark, tmp_path):
    path = tmp_path / "rows.csv"
    path.write_text("N, Value ,lat,date\n2.9,1.0005,1e-3,2020-01-02\nx,x,x,x\n")
    typed_df = scan_csv_typed(
        spark,
        str(path),
        {"date": "date", "n": "count", "value": "money", "lat": "double"},
    )
    assert typed_df.collect() == [
        (2, Decimal("1.001"), 0.001, date(2020, 1, 2)),
        (None,) * 4,
    ]


def test_csv_round_trip_preserves_special_strings(spark, frame, tmp_path):
    values = ["a\rb", "a\r\nb", "\n\n", " x ", "\t", '"', '""', "a\\", '\\"']
    values += ["#x", "NA", "null", ",", "é\N{ROCKET}", None]
    rows = [(value, value) for value in values]
    csv_sink(
        frame([("stale", "stale")], "a string, b string"), str(tmp_path / "new" / "out")
    )
    csv_sink(frame(rows, "a string, b string"), str(tmp_path / "new" / "out"))
    assert_rows_equal(
        scan_csv(spark, str(tmp_path / "new" / "out"), infer_types=False), rows
    )
    assert [row["a"] for row in read_csv_rows(tmp_path / "new" / "out")] == [
        value or "" for value in values
    ]


@pytest.mark.parametrize("sink", [csv_sink, parquet_sink])
def test_sinks_do_not_overwrite_unmanaged_files(frame, tmp_path, sink):
    df = frame([(1,)], "n int")
    df.write.parquet(str(tmp_path / "theirs"))
    sink(df, str(tmp_path / "ours"))
    (tmp_path / "ours" / "notes.txt").write_text("keep")
    paths_before = set(tmp_path.rglob("*"))
    for target in (
        tmp_path,
        tmp_path / "theirs",
        tmp_path / "ours",
        tmp_path / "ours" / "notes.txt",
    ):
        with pytest.raises(FileExistsError):
            sink(df, str(target))
    assert set(tmp_path.rglob("*")) == paths_before


def test_failed_publish_preserves_previous_output(spark, tmp_path):
    publish_csv(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="broken"):
        publish_csv(
            spark.range(2).select(F.raise_error("broken").cast("long").alias("id")),
            str(tmp_path),
        )
    assert read_csv_rows(tmp_path) == [{"id": "0"}, {"id": "1"}]


def test_typed_parquet_columns_are_parsed_like_string_columns(foreign_spark, tmp_path):
    columns = {
        "POE": ["Gate"],
        "country": ["AAA"],
        "date": [datetime(2020, 1, 2)],
        "arrivals": [2e7],
    }
    received_at = datetime(2020, 1, 3, 1, tzinfo=timezone.utc)
    pq.write_table(
        pa.table({**columns, "received_at": [received_at]}),
        tmp_path / "visitor_arrivals.parquet",
    )
    arrivals_df = parse_arrivals(read_table(foreign_spark, str(tmp_path), ARRIVALS))
    assert arrivals_df.select("poe", "date", "arrivals", "received_at").collect() == [
        ("Gate", date(2020, 1, 2), 20_000_000, received_at.replace(tzinfo=None))
    ]


def test_shared_folder_uses_session_config_and_is_required_on_cluster():
    cluster_session = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert get_shared_folder(cluster_session) == "hdfs:///shared"
    cluster_session.conf = {}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_scratch_folder_cleanup_preserves_shared_folder(spark):
    with scratch_folder(spark) as scratch_dir:
        write_text(spark, f"{scratch_dir}/note", "")
    assert not exists(spark, scratch_dir) and exists(spark, get_shared_folder(spark))


def get_scanned_batch_ids(table):
    return {
        int(path.split("/")[-3].split("_")[1]) for path in table.read().inputFiles()
    }


@pytest.fixture
def totals(spark, tmp_path):
    return IncrementalTable(
        spark,
        str(tmp_path),
        "key string, n long",
        lambda df: group_sum(df, ["key"], "n"),
        2,
    )


def test_incremental_table_add_is_idempotent_per_batch(totals, frame):
    assert totals.read().isEmpty()
    for batch_id in (0, 1, 1, 2, 3, 3, 0, 10):
        totals.add(
            frame([("all", 1), (f"only {batch_id}", 1)], totals.schema), batch_id
        )
    assert totals.batch_ids() == [0, 1, 2, 3, 10]
    assert_rows_equal(
        totals.read(),
        [("all", 5), *((f"only {batch_id}", 1) for batch_id in totals.batch_ids())],
    )
    assert get_scanned_batch_ids(totals) == {2, 3, 10}


def test_incremental_table_ignores_uncommitted_batch_and_allows_retry(
    totals, frame, monkeypatch
):
    totals.add(frame([("a", 1)], totals.schema), 0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            running_table, "commit_manifest", Mock(side_effect=InterruptedError)
        )
        totals.add(frame([("a", 100)], totals.schema), 1)
    assert_rows_equal(totals.read(), [("a", 1)])
    totals.add(frame([("a", 2)], totals.schema), 1)
    assert_rows_equal(totals.read(), [("a", 3)])


def test_incremental_table_compacts_and_replaces_only_affected_partitions(
    spark, frame, tmp_path
):
    old_date = date(2020, 1, 5)
    new_date = date(2023, 6, 5)
    sum_by_day = partial(group_sum, keys=["day"], value="n")
    table = IncrementalTable(
        spark, str(tmp_path), "day date, n long", sum_by_day, 1, "trunc(day, 'month')"
    )
    table.add(frame([(old_date, 1), (new_date, 1)], table.schema), 0)
    for batch_id in range(1, 5):
        table.add(frame([(new_date, 1)], table.schema), batch_id)
    assert_rows_equal(table.read(), [(old_date, 1), (new_date, 5)])
    assert table.note("touched") == ["2023-06-01"] and get_scanned_batch_ids(table) == {
        0,
        3,
        4,
    }
    table.replace(frame([], table.schema), 5, ["2023-06-01"])
    assert_rows_equal(table.read(), [(old_date, 1)])
    assert len(list(tmp_path.glob("*/period=2020-01-01"))) == 1


def test_append_only_table_is_compacted(spark, frame, tmp_path):
    table = IncrementalTable(spark, str(tmp_path), "n int", max_folders=2)
    for batch_id in range(3):
        table.add(frame([(7,)], table.schema), batch_id)
    assert_rows_equal(table.read(), [(7,)] * 3)
    assert get_scanned_batch_ids(table) == {2}
