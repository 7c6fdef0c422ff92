"""The command-line entry point."""

from __future__ import annotations

from rivulet import cli
from tests.fixtures import write_tables


def test_args_and_values():
    a = cli.parse_args(["late_rows", "--data-dir", "/d", "--param", "delay=5", "--param", "x=true"])
    assert a.job == "late_rows" and a.param == ["delay=5", "x=true"]
    assert cli._value("5") == 5 and cli._value("true") is True and cli._value("s") == "s"


def test_runs_a_job_to_files(spark, tmp_path):
    d = write_tables(str(tmp_path / "d"))
    out = str(tmp_path / "out")
    cli.main(["group_count_avg", "--data-dir", d, "--output", out, "--format", "json"])
    got = {r.id: r.cnt for r in spark.read.json(out).collect()}
    assert got == {"sensor_1": 4, "sensor_6": 1, "sensor_7": 1, "sensor_10": 1}
