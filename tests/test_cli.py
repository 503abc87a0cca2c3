import os
import subprocess
import sys
import zipfile
from pathlib import Path

import pyspark
import pytest

import panewright
from panewright import cli
from panewright.plans.catalog import JOBS
from panewright.plans.game.weapons_sql import WEAPON_SCORE_CLUSTER_JOB
from panewright.sources.tables import BROKER_SCHEMA, STORE_MESSAGES
from panewright.streaming.options import Mode
from tests.builders import at, battle, encode_csv_line, sale_line
from tests.support import (
    Deployment,
    assert_results_equal,
    create_df,
    in_order,
    to_sorted_rows,
    run_sql,
)

pytestmark = pytest.mark.concurrent


def run(spark, argv):
    cli.run(spark, cli.build_parser().parse_args(argv))


@pytest.mark.parametrize(
    "arguments",
    [
        ["weapon_session_score", "--source", "in"],
        ["weapon_session_score", "--output", "out"],
        [
            "weapon_session_score",
            "--source",
            "in",
            "--output",
            "out",
            "--map-bonus",
            "many",
        ],
        ["no_such_job", "--source", "in", "--output", "out"],
    ],
)
def test_invalid_arguments_fail_before_spark_starts(monkeypatch, arguments):
    monkeypatch.delattr(cli, "build_session")
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments)


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    assert all(name in parser.format_help() for name in JOBS)
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--output" in capsys.readouterr().out


def test_restart_does_not_publish_duplicates(spark, odd_dir, tmp_path):
    for _ in range(2):
        messages_df = cli.weapon_score_cluster_job(spark, str(odd_dir), str(tmp_path))
        assert_results_equal(messages_df, run_sql(WEAPON_SCORE_CLUSTER_JOB, odd_dir))


def test_job_with_open_windows_is_not_drained_by_default(spark, tmp_path):
    job = Deployment(spark, tmp_path, "store_profit_tumbling")
    job.feed("store_messages", [(1, at(0), sale_line())]).run(Mode.CATCH_UP)
    argv = [
        "store_profit_tumbling",
        "--source",
        str(job.data),
        "--output",
        str(job.output),
    ]
    with pytest.raises(SystemExit, match="open windows"):
        run(spark, argv)
    run(spark, [*argv, "--mode", "drain"])
    assert job.messages() == ["('S1', 1)"]


def test_cli_options_are_passed_to_job(spark, tmp_path):
    job = Deployment(spark, tmp_path, "store_profit_tumbling")
    job.feed("store_messages", [(1, at(0), sale_line("not read", city="Pune"))])
    job.feed("battle_messages", [(1, at(0), sale_line("S9", city="Pune"))])
    table_override = f"store_messages={job.data}/battle_messages.parquet"
    options = ["--cities", "Pune", "Agra", "--mode", "batch", "--table", table_override]
    options += ["--forward", "text", "--forward-option", f"path={tmp_path}/forwarded"]
    path_args = ["--output", str(job.output), "--source", str(job.data)]
    run(spark, ["store_profit_tumbling", *options, *path_args])
    assert job.messages() == ["('S9', 1)"]
    assert (
        "".join(part.read_text() for part in tmp_path.glob("forwarded/part-*"))
        == "('S9', 1)\n"
    )


def test_source_connector_is_configurable(spark, tmp_path):
    job = Deployment(spark, tmp_path, "store_profit_tumbling")
    topic_dir = tmp_path / "topic"
    source_args = ["--source-format", "json", "--source-option", f"path={topic_dir}"]
    for offset in (1, 2):
        record = (0, offset, at(100 * offset), sale_line(profit=offset))
        create_df(spark, [record], BROKER_SCHEMA).write.json(
            str(topic_dir), mode="append"
        )
        run(
            spark,
            [
                "store_profit_tumbling",
                *source_args,
                "--quiet",
                "--output",
                str(job.output),
            ],
        )
    assert job.messages() == ["('S1', 1)", "('S1', 2)"]


def test_shared_topic_is_routed_to_streaming_input_tables(spark, tmp_path):
    # The corrupt record is synthetic.
    job = Deployment(spark, tmp_path, "store_profit_deduplicated")
    topic_dir = tmp_path / "topic"
    source_args = ["--source-format", "orc", "--source-option", f"path={topic_dir}"]
    payloads = [
        sale_line(),
        encode_csv_line(battle()),
        encode_csv_line((1,) * 16),
        b"\xff\r\n",
        b"",
        None,
    ]
    for partition in (0, 1):
        records = [
            (partition, offset, at(1), payload)
            for offset, payload in enumerate(payloads)
        ]
        create_df(spark, records, BROKER_SCHEMA).write.orc(
            str(topic_dir), mode="append"
        )
        run(spark, ["route_shared_topic", *source_args, "--output", str(job.data)])
    assert to_sorted_rows(job.run().select("n_messages")) == [(2,)]
    for subdir, expected in (
        ("battle_messages.parquet", payloads[1:3]),
        ("quarantine", payloads[3:]),
    ):
        routed_df = STORE_MESSAGES.read(spark, str(job.data / subdir)).select("value")
        assert to_sorted_rows(routed_df) == in_order(zip(expected * 2))


def test_report_is_written_to_output_dir(spark, tmp_path):
    job = Deployment(spark, tmp_path, "battle_points")
    job.feed("battle_history", [(1, at(0), *battle()[:14], "elsewhere", 15)])
    path_args = ["--source", str(job.data), "--output", str(job.output)]
    run(spark, ["battle_points", *path_args, "--map-bonus", "100"])
    assert to_sorted_rows(job.table("results")) == [
        (1, "G1,A,Ann,T1,Moths,Bow", 1, 4, 100, 105)
    ]


def test_spark_submit_runs_job_and_prints_all_messages_untruncated(spark, tmp_path):
    package_dir = Path(panewright.__file__).parent
    with zipfile.ZipFile(tmp_path / "panewright.zip", "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    job = Deployment(spark, tmp_path, "weapon_session_score")
    winners = ["A", "Ä" * 5000, *(f"U{n}" * 20 for n in range(1500))]
    job.feed(
        "battle_messages",
        [(n, at(0), encode_csv_line(battle(w))) for n, w in enumerate(winners)],
    )
    submit_cmd = [
        Path(pyspark.__file__).parent / "bin" / "spark-submit",
        "--master",
        "local[2]",
    ]
    submit_cmd += ["--conf", "spark.log.level=ERROR"]
    app_args = [
        "--py-files",
        "panewright.zip",
        package_dir / "__main__.py",
        "weapon_session_score",
    ]
    job_args = [
        "--output",
        "output",
        "--source",
        "data",
        "--conf",
        "spark.ui.enabled=false",
    ]
    process = subprocess.run(
        [*submit_cmd, *app_args, *job_args],
        cwd=tmp_path,
        env={**os.environ, "PYSPARK_PYTHON": sys.executable},
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert process.returncode == 0, process.stdout + process.stderr
    assert job.messages() == sorted(
        f"('G1,{w},Ann,T1,Moths,Bow', 5.0)" for w in winners
    )
    assert (
        sorted(line for line in process.stderr.splitlines() if line[:2] == "('")
        == job.messages()
    )


def test_sales_file_can_be_published_and_streamed(spark, tmp_path):
    csv_lines = [
        b"header\r\n",
        *(sale_line(profit=n, sold_at=n + 1) for n in range(1, 21)),
    ]
    (tmp_path / "sales.csv").write_bytes(b"".join(csv_lines))
    job = Deployment(spark, tmp_path, "store_profit_tumbling")
    source_args = ["--source", "unused", "--table", f"store_files={tmp_path}/sales.csv"]
    run(
        spark,
        ["publish_files", *source_args, "--feeds", "store", "--output", str(job.data)],
    )
    job.run()
    assert job.messages() == [f"('S1', {sum(range(19))})", f"('S1', {19 + 20})"]
