"""Tests for record parsing and file reading. The malformed lines are synthetic."""

import os
import re

import pytest
from pyspark.errors import SparkRuntimeException

from panewright.session import overriding
from panewright.sources import records
from panewright.sources.disorder import compute_watermark_delay
from panewright.sources.tables import STORE_MESSAGES, from_broker_records
from panewright.sources.text_files import FileSet, split_lines
from panewright.streaming.job import UnreadableFilesError
from panewright.streaming.options import Mode
from tests.builders import SECOND, at, battle, encode_csv_line, sale_line, write_table
from tests.support import Deployment, create_df, to_sorted_rows

FILES = {
    "plain.csv": b"head\r\none\r\ntwo\n",
    "empty.csv": b"",
    "blank lines 100%.csv": b"\n\r\n\nlast",
    "odd+bytes.gz": b"\xef\xbb\xbfmark\nlone\rcr\r\r\n\xff\xfe\n"
    + b"long" * 9
    + b"\nends in\r",
    "day [2]/a+b.csv": b"\xef\xbb\xbfmark\nlone\rcr\r\r\n\xff\n"
    + b"long" * 9
    + b"\nends in\r",
    "day [2]/plain.csv": b"\xef\xbb\xbf\nended\n",
}


def values(spark, *lines):
    return create_df(spark, list(enumerate(lines)), "seq bigint, value binary")


def test_reports_first_applicable_reject_reason(spark):
    lines = [
        None,
        b"a,\xff",
        b"",
        b"S,Mumbai,P,T,x,1,2",
        b"S,Mumbai,P,T,8.0,1,2,0",
        sale_line(),
    ]
    parsed_rows = (
        records.parse_sale_lines(values(spark, *lines)).orderBy("seq").collect()
    )
    reasons = [
        "no_value",
        "bad_utf8",
        "too_few_fields",
        "too_few_fields",
        "bad_integer",
        None,
    ]
    assert [row.reject_reason for row in parsed_rows] == reasons


def test_invalid_event_time_is_null_and_extra_fields_are_ignored(spark):
    timestamps = [b"4294967295", b"4294967296", b"-1", b"15/03/2025", b"0,extra,7"]
    sales_df = records.sales(
        values(spark, *(b" S ,Pune,,T,2,3,1," + ts for ts in timestamps))
    )
    assert to_sorted_rows(
        sales_df.select("seq", "store_id", "product_id", "profit", "event_ts")
    ) == [
        (seq, "S ", "", -4, micros)
        for seq, micros in enumerate([4294967295_000_000, None, None, None, 0])
    ]


@pytest.mark.parametrize("line", [None, b"\xff", b"one field", b"S,Mumbai,P,T,x,1,2,0"])
def test_strict_mode_fails_on_malformed_line_that_may_match_city_filter(spark, line):
    with pytest.raises(SparkRuntimeException, match="rejected line"):
        records.sales(values(spark, line), ["Mumbai"], strict=True).count()


def test_strict_mode_ignores_invalid_numbers_in_excluded_cities(spark):
    overflow_line = b"S,Pune,P,T,9223372036854775807,1,9,0"
    lines_df = values(
        spark, b"S,Pune,P,T,x,1,2,0", b"S,Pune", overflow_line, sale_line(profit=7)
    )
    assert to_sorted_rows(
        records.sales(lines_df, ["Mumbai"], strict=True).select("profit")
    ) == [(7,)]


def test_short_battle_counts_as_win_but_is_not_scored(spark):
    lines_df = values(
        spark,
        encode_csv_line(battle(seconds=9)),
        encode_csv_line(battle()[:5]),
        encode_csv_line(battle()),
    )
    assert records.wins(lines_df, strict=True).count() == 3
    assert records.battles(lines_df).count() == 2
    assert to_sorted_rows(records.scored_battles(lines_df).select("seq", "points")) == [
        (2, 5)
    ]
    with pytest.raises(SparkRuntimeException, match="too_short_to_score"):
        records.scored_battles(lines_df.where("seq = 0"), strict=True).count()


def test_broker_records_get_unique_seq_per_partition_and_offset(spark):
    rows = [
        (partition, offset, at(0), b"x") for offset in (5, 6) for partition in (0, 1)
    ]
    schema = "partition bigint, offset bigint, timestamp timestamp, value binary"
    messages_df = from_broker_records(create_df(spark, rows, schema))
    assert messages_df.columns == ["seq", "arrival_ts", "value"]
    seq_numbers = [row.seq for row in messages_df.collect()]
    assert seq_numbers == sorted(set(seq_numbers))


def write_files(directory) -> None:
    for name, content in FILES.items():
        (directory / name).parent.mkdir(exist_ok=True)
        (directory / name).write_bytes(content)


def expected_lines(skip_header: bool = False) -> list[tuple]:
    expected = []
    for name, content in FILES.items():
        *terminated_lines, remainder = re.split(rb"\r?\n", content)
        expected += [
            (name, line)
            for line in (terminated_lines + [remainder] * bool(remainder))[skip_header:]
        ]
    return sorted(expected)


@pytest.mark.parametrize("split_bytes", [0, 2**20])
@pytest.mark.parametrize("skip_header", [False, True])
def test_split_lines_preserves_raw_bytes(spark, tmp_path, split_bytes, skip_header):
    write_files(tmp_path)
    blocks_df = FileSet("files", split_bytes=split_bytes).read(spark, str(tmp_path))
    lines_df = split_lines(blocks_df, skip_header)
    assert to_sorted_rows(lines_df.select("file_name", "value")) == expected_lines(
        skip_header
    )


@pytest.mark.parametrize("size", [4, 7, 30])
def test_blocks_reassemble_into_original_file_at_any_partition_size(
    spark, tmp_path, size
):
    write_files(tmp_path)
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": str(size)}):
        blocks = to_sorted_rows(
            FileSet("files", split_bytes=0).read(spark, str(tmp_path))
        )
    contents = dict.fromkeys(FILES, b"")
    for name, _, offset, content in blocks:
        assert offset == len(contents[name])
        contents[name] += content
    assert contents == FILES
    assert len(blocks) >= len(FILES)


def test_reads_large_and_small_files_from_hadoop_viewfs(spark, tmp_path):
    write_files(tmp_path)
    with overriding(spark, {"fs.viewfs.mounttable.files.link./in": tmp_path.as_uri()}):
        blocks_df = FileSet("files", split_bytes=20, list_empty=True).read(
            spark, "viewfs://files/in"
        )
        assert to_sorted_rows(blocks_df.select("file_name", "content")) == sorted(
            FILES.items()
        )


@pytest.mark.parametrize("mode", [Mode.BATCH, Mode.DRAIN])
def test_every_input_file_is_read_or_reported(spark, tmp_path, caplog, mode):
    write_files(tmp_path / "in")
    hidden_files = ["_b.txt", "day [2]/.c.txt"]
    for name in hidden_files:
        (tmp_path / "in" / name).write_bytes(b"line")
    job = Deployment(spark, tmp_path, "text_scan", feeds=["battle"])
    sources = {"battle_files": str(tmp_path / "in")}
    with pytest.raises(UnreadableFilesError):
        job.run(mode, sources=sources, strict=True)
    assert (
        to_sorted_rows(job.run(mode, sources=sources).drop("feed")) == expected_lines()
    )
    assert all(name in caplog.text for name in hidden_files)


@pytest.mark.parametrize("mode", [Mode.BATCH, Mode.DRAIN])
def test_many_small_files_are_scanned_in_few_tasks(spark, tmp_path, mode):
    input_dir, copy_ids = tmp_path / "in", range(40)
    input_dir.mkdir()
    for copy_id in copy_ids:
        write_files(input_dir / str(copy_id))
    job = Deployment(spark, tmp_path, "text_scan", feeds=["store"])
    with overriding(spark, {"spark.sql.files.minPartitionNum": "2"}):
        original_conf = dict(spark.conf.getAll)
        lines_df = job.run(mode, sources={"store_files": str(input_dir)})
        assert dict(spark.conf.getAll) == original_conf
    assert 2 <= len(lines_df.inputFiles()) <= 3
    expected = [
        (f"{copy_id}/{name}", line)
        for copy_id in copy_ids
        for name, line in expected_lines(True)
    ]
    assert to_sorted_rows(lines_df.drop("feed")) == sorted(expected)


def test_scan_respects_configured_file_open_cost(spark, tmp_path):
    write_files(tmp_path / "in")
    job = Deployment(spark, tmp_path, "text_scan", feeds=["battle"])
    spark_conf = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.openCostInBytes": "1g",
    }
    with overriding(spark, spark_conf):
        lines_df = job.run(sources={"battle_files": str(tmp_path / "in")})
    assert len(lines_df.inputFiles()) == sum(map(bool, FILES.values()))


def test_published_lines_have_stable_seq_and_use_event_time_or_file_mtime(
    spark, tmp_path
):
    input_dir = tmp_path / "in"
    input_dir.mkdir()

    def publish(name: str) -> list[tuple]:
        (input_dir / name).write_bytes(b"header\n" + sale_line(sold_at=5) + b"undated")
        os.utime(input_dir / name, (77, 77))
        job = Deployment(spark, tmp_path / name, "publish_files", feeds=["store"])
        return to_sorted_rows(
            job.run(Mode.BATCH, sources={"store_files": str(input_dir)}).drop("feed")
        )

    initial_rows = publish("z.csv")
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        all_rows = publish("a.csv")
    assert [row[:2] for row in initial_rows] == [
        (initial_rows[0][0], at(5)),
        (initial_rows[0][0] + 1, 77 * SECOND),
    ]
    assert set(initial_rows) < set(all_rows)
    assert len({seq for seq, _, _ in all_rows}) == 4


def test_watermark_delay_is_computed_in_file_read_order(spark, tmp_path):
    def add_file_and_compute_delay(mtime: int, *arrival_seconds: int) -> int:
        existing_files = set(tmp_path.rglob("*.parquet/*"))
        write_table(
            tmp_path,
            "store_messages",
            [(0, at(second), b"") for second in arrival_seconds],
        )
        (new_file,) = set(tmp_path.rglob("*.parquet/*")) - existing_files
        os.utime(new_file, (mtime, mtime))
        return compute_watermark_delay(STORE_MESSAGES.load(spark, str(tmp_path)))

    assert add_file_and_compute_delay(1, 0, 100) == 1
    assert add_file_and_compute_delay(2, 60, 200) == 41
    assert add_file_and_compute_delay(2, 300, 400) == 341
