import pytest

from hazecast import cli
from tests.helpers import day, write_tables
from tests.networks import city_day


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())


def test_failed_strict_check_returns_nonzero_exit_code(spark, tmp_path, capsys):
    assert cli.main(["check_hourly", write_tables(tmp_path)], spark) == 0
    assert cli.main(["check_hourly", str(tmp_path), "--strict"], spark) == 1
    assert "hourly feed: empty (1)" in capsys.readouterr().err


def test_cli_options_are_passed_to_job(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, city_days=[city_day("Ash", day(i), 10) for i in range(3)]
    )
    assert (
        cli.main(["check_city_days", data_dir, "--strict", "--min-days", "3"], spark)
        == 0
    )
    assert (
        cli.main(["check_city_days", data_dir, "--strict", "--min-days", "4"], spark)
        == 1
    )
