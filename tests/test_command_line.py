import pytest

from askframe.__main__ import main
from askframe.jobs import discover_jobs
from tests.support import collect_sorted_rows, sample_dir


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_cli_options_are_passed_to_job(spark, tmp_path, capsys):
    main(
        [
            "orders_by_period",
            sample_dir("sf0.001"),
            "--as-of",
            "2030-01-01",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "out")), "order_count")
        == [(0,)] * 4
    )
    main(["buyers_year_over_year", sample_dir("sf0.001"), "--years", "1996", "1998"])
    assert "spent_1998" in capsys.readouterr().out
