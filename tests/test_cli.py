"""The command line finds jobs and passes options through."""

from __future__ import annotations

import pyarrow.parquet as pq

from blotter.cli import find_job, main
from blotter.plans import report_jobs


def test_find_job():
    assert find_job("yearly_counts") is report_jobs.yearly_counts


def test_main_writes_result(spark, sf_small, scratch):
    main(["top_theft_locations", "--tables", sf_small, "--output", f"{scratch}/out", "--as-of-year", "2020"])
    got = pq.read_table(f"{scratch}/out").num_rows
    assert got == report_jobs.top_theft_locations(spark, sf_small, 2020).count()


def test_option_values():
    from blotter.cli import _value
    assert _value("2020") == 2020 and _value("false") is False and _value("THEFT") == "THEFT"
