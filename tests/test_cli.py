import json

import pytest

from rowferry import cli
from rowferry.sinks.table import Table
from rowferry.sources.datasets import FEED_MESSAGES_SCHEMA, FEED_SETTINGS_SCHEMA
from tests.support import (
    FileStreamSource,
    message,
    collect_sorted_rows,
    make_feed_setting,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda command: cli.main(command.replace("@", f"{tmp_path}/").split(), spark)


def test_replicate_compact_and_show_with_json_input(spark, tmp_path, run):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/0.json").write_text(
        json.dumps(message(1, "007,a,I", received_at="2024-03-04T00:00:00Z"))
    )
    run("replicate @in @table --format json --mode Optimize --alpha-field K")
    run("replicate @in @table --format json --mode Optimize --alpha-field K --stream")
    run("compact @table")
    run("show @table --output @shown")
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "shown"))) == [
        ("7", "a", "I", 1, 0)
    ]


@pytest.mark.parametrize(
    "line, table, rows",
    [
        ("load @log @out", "out", 1),
        ("resync @log @log @out", "out", 1),
        ("write-requests @log @out --exact-decimals", "out", 1),
        ("transform @log @settings @out", "out", 2),
        ("create-tables @log @settings @out", "out/erp/t1", 0),
        ("replicate-feeds @log @settings @out --stream", "out/erp/t1", 1),
    ],
)
def test_commands_write_output_tables(spark, tmp_path, run, line, table, rows):
    FileStreamSource(tmp_path / "log", FEED_MESSAGES_SCHEMA).deliver(
        message(1, "a,1,I"), message(2, None, kind="Element")
    )
    FileStreamSource(tmp_path / "settings", FEED_SETTINGS_SCHEMA).deliver(
        make_feed_setting(1)
    )
    run(line)
    assert Table.open(spark, str(tmp_path / table)).read().count() == rows


def test_runs_job_by_name(spark, awkward_dir, capsys):
    cli.main(["run", "message_sizes", awkward_dir], spark)
    assert "attribute_bytes" in capsys.readouterr().out
