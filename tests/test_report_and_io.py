"""The bundled measure report, generic I/O and the command line."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from meteolake.operators import describe
from meteolake.plans import measure_report, observation_reports
from meteolake.sources import files
from meteolake.sources.tables import read_table


def test_measure_report_reads_the_facts_once_more_after_counting_them(spark, small_dir):
    plan = measure_report.run_measure_report(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") <= 2 and "InMemoryTableScan" not in plan  # the daily series and its extremes


def test_totals_of_an_empty_table(spark, small_dir):
    nothing = read_table(spark, small_dir, "observations").limit(0)
    assert [(r.is_total, r["count"], r.mean) for r in describe.describe_by_year(nothing).collect()] == [(True, 0, None)]
    assert {r.section for r in measure_report.measure_report(nothing).collect()} == {"yearly", "outliers", "box"}


def test_csv_round_trip_and_empty_batch(spark, small_dir, tmp_path):
    stations = read_table(spark, small_dir, "stations")
    path = str(tmp_path / "stations_csv")
    assert files.write_csv(stations, path)
    back = files.read_csv(spark, path, stations.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, stations.collect()))
    assert not files.write_csv(stations.limit(0), str(tmp_path / "empty"))


def test_run_sql_binds_parameters(spark, small_dir):
    facts = read_table(spark, small_dir, "observations")
    out = files.run_sql(spark, "SELECT count(*) AS n FROM facts WHERE station_id = :s", {"facts": facts},
                        {"s": "no-such-station"})
    assert out.collect()[0]["n"] == 0


def test_command_line_writes_a_report(spark, small_dir, tmp_path):
    from meteolake.__main__ import available, main

    assert "province_summary" in available() and "clean_observations" in available()
    out = str(tmp_path / "summary")
    assert main(["province_summary", small_dir, out]) == 0
    assert spark.read.parquet(out).count() == observation_reports.run_province_summary(spark, small_dir).count()


def test_command_line_runs_sql_and_keeps_earlier_output(spark, small_dir, tmp_path):
    from meteolake.__main__ import main

    out = str(tmp_path / "codes")
    args = ["sql", small_dir, out, "--query", "SELECT province_code FROM provinces WHERE province_code < '10'"]
    assert main([*args, "--csv"]) == main([*args, "--csv"]) == 0
    assert files.read_csv(spark, out).count() == 18
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(args)
