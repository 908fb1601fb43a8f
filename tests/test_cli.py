import re
from pathlib import Path

import pytest

from shelfweld import cli


def test_cli_options_are_passed_to_job(spark, odd_data, tmp_path):
    cli.main(
        [
            "slice_rows",
            odd_data,
            "--start",
            "2",
            "--stop",
            "4",
            "--save",
            str(tmp_path / "page"),
        ]
    )
    assert sorted(
        row.position for row in spark.read.parquet(str(tmp_path / "page")).collect()
    ) == [2, 3]


def test_prints_result_and_persists_outputs(spark, odd_data, tmp_path, capsys):
    cli.main(["review_raw_lines", odd_data, "--output-dir", str(tmp_path)])
    assert "reviewed" in capsys.readouterr().out
    assert list(tmp_path.glob("reviewed_lines/*/part-*.txt"))


def test_every_job_has_help_and_is_listed_in_readme(capsys):
    readme = Path(__file__).parents[1].joinpath("README.md").read_text()
    assert cli.discover_jobs().keys() <= set(re.findall(r"`(\w+)`", readme))
    parser = cli.build_parser()
    for args in [[], *([name] for name in cli.discover_jobs())]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
        assert "usage" in capsys.readouterr().out
