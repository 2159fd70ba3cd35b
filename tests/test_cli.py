"""Test the command-line interface using synthetic log lines."""

import pytest

from tallyfit import cli
from tests.support.awkward_tables import make_log_line
from tests.support.compare import assert_rows_equal
from tests.support.files import write_lines


@pytest.fixture
def log_folder(tmp_path) -> str:
    write_lines(
        tmp_path / "logs" / "a.log",
        [make_log_line("a.jp"), make_log_line("b.uk", status="404")],
    )
    return str(tmp_path / "logs")


def run(spark, *argv):
    return cli.run(spark, cli.build_parser().parse_args(list(map(str, argv))))


def test_every_job_has_a_command_with_help(capsys):
    parser = cli.build_parser()
    for job in cli.get_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job.__name__.replace("_", "-"), "--help"])
        assert "--save PATH" in capsys.readouterr().out


def test_main_prints_the_result(spark, log_folder, capsys):
    cli.main(["log-visitor-report", log_folder])
    assert "a.jp" in capsys.readouterr().out


def test_dates_are_parsed(spark, log_folder, tmp_path):
    report = run(
        spark, "log-traffic-report", log_folder, tmp_path, "b.uk", "1995-08-15"
    )
    assert dict(report.collect())["not_found_day_host"] == 1


def test_lists_are_parsed_and_the_result_can_be_saved(spark, log_folder, tmp_path):
    output_path = str(tmp_path / "saved")
    options = ["--markers", ".uk", ".fr", "--save", output_path]
    run(spark, "log-country-report", log_folder, tmp_path, *options)
    assert_rows_equal(spark.read.parquet(output_path), [(".uk", 1), (".fr", 0)])


def test_streaming_job_reads_input_directory(spark, log_folder, tmp_path):
    totals = run(
        spark, "stream-host-totals", log_folder, tmp_path, "--file-format", "text"
    )
    assert_rows_equal(totals.select("host", "requests"), [("a.jp", 1), ("b.uk", 1)])
