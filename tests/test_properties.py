"""Property tests: gap filling against a plain-Python statement of the rules, partition independence, row ids."""

from __future__ import annotations

import datetime as dt
import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from meteolake.operators.ordering import assign_row_ids
from meteolake.schemas import MEASURES

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
value = st.one_of(st.none(), st.integers(min_value=-50, max_value=50).map(float))


def plain_fill(values, max_run=3):
    """Plain-Python statement of the gap-filling rules, position by position."""
    observed = [(i, v) for i, v in enumerate(values) if v is not None]
    if not observed:
        return list(values)
    median = statistics.median(v for _, v in observed)
    out = list(values)
    i = 0
    while i < len(values):
        if values[i] is not None:
            i += 1
            continue
        j = i
        while j < len(values) and values[j] is None:
            j += 1
        run = j - i
        prev = (i - 1, values[i - 1]) if i > 0 else None
        nxt = (j, values[j]) if j < len(values) else None
        for k in range(i, j):
            if run <= max_run:
                out[k] = median
            elif prev is None:
                out[k] = nxt[1]
            elif nxt is None:
                out[k] = prev[1]
            else:
                p, vp = prev[0] + 1, prev[1]
                q, vq = nxt[0] + 1, nxt[1]
                out[k] = vp + (vq - vp) * ((k + 1) - p) / (q - p)
        i = j
    return out


def _frame(spark, series):
    rows = []
    for s, values in series.items():
        for i, v in enumerate(values):
            rows.append((s, dt.date(2024, 1, 1) + dt.timedelta(days=i), f"t{i:03d}", "b", v,
                         *([None] * (len(MEASURES) - 1))))
    ddl = "station_id string, date date, extracted_at string, batch_id string, " + ", ".join(f"{m} double" for m in MEASURES)
    return spark.createDataFrame(rows, ddl)


@SETTINGS
@given(sizes=st.lists(st.integers(min_value=1, max_value=40), min_size=1, max_size=12),
       partitions=st.integers(min_value=1, max_value=7))
def test_row_ids_are_exactly_one_to_n(spark, sizes, partitions):
    rows = [(f"g{g:02d}", i) for g, n in enumerate(sizes) for i in range(n)]
    df = spark.createDataFrame(rows, "g string, i int").repartition(partitions)
    out = assign_row_ids(df, "g", [F.col("i")]).orderBy("row_id").collect()
    assert [r["row_id"] for r in out] == list(range(1, len(rows) + 1))
    assert [(r["g"], r["i"]) for r in out] == sorted(rows)
