"""Jobs that write: dimension load, fact append, fact merge, payload landing and the stream.

Each job writes into fresh folders under pytest's temporary directory.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from meteolake.plans import  raw_cleaning
from meteolake.sources.tables import read_table

FACT_KEY = ["date", "station_id"]


def test_clean_job_replaces_previous_output(spark, small_dir, tmp_path):
    target = str(tmp_path / "clean")
    first = raw_cleaning.run_clean_observations(spark, small_dir, target).count()
    second = raw_cleaning.run_clean_observations(spark, small_dir, target)
    assert second.count() == first == second.select("row_id").distinct().count()
