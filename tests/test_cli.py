"""The command-line entry point runs a job and writes its result."""

from __future__ import annotations

import pytest

from pitboss.__main__ import main


def test_cli_writes_job_result(spark, sf0001, scratch_dir):
    out = f"{scratch_dir}/one_day"
    main(["floor_report_one_day", sf0001, "--as-of", "2019-01-10", "--output", out])
    rows = spark.read.parquet(out).collect()
    assert rows and all(str(r.gamingday) == "2019-01-10" for r in rows)
    main(["floor_report_one_month", sf0001, "--year", "2019", "--month", "2", "--output", out])
    assert {r.gamingday.month for r in spark.read.parquet(out).collect()} == {2}


def test_cli_rejects_options_that_a_job_does_not_take(sf0001):
    with pytest.raises(SystemExit):
        main(["slot_floor_daily", sf0001, "--cutoff", "2019-02-01"])
