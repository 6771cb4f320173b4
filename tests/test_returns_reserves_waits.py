"""Returned claims, reserves, item counts over quarters, overdue cases and order waits against plain versions."""

import datetime as dt
import random
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dutyrisk.config import CalibrationConfig
from dutyrisk.plans import item_counts, reserves
from dutyrisk.sources.schemas import INPUTS
from dutyrisk.sources.sinks import folders

CFG = CalibrationConfig(run_date=dt.date(2024, 5, 1))


def rows(df):
    return [tuple(r) for r in df.collect()]


def new_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def table(spark, name, columns, values):
    """Rows of an input table that has NULLs in all other columns."""
    schema = INPUTS[name]
    given = [dict(zip(columns, v)) for v in values]
    return spark.createDataFrame([tuple(g.get(f, None) for f in schema.fieldNames()) for g in given], schema)


def test_reserve_grows_each_month_like_earlier_ones(spark):
    months = [dt.date(2024, m, 1) for m in range(1, 6)]
    totals = [[10, 30, 30, 60, 99], [0, 10, 20, 99], [5, 20, 99], [8, 99], [99]]  # what May brought does not count yet
    cohorts = spark.createDataFrame(
        [(m, a, float(v), Decimal(0 if m.month == 4 else 100)) for m, vs in zip(months, totals) for a, v in enumerate(vs)],
        "order_month date, months_after int, cumulative_received double, shipped_amount decimal(28,2)")
    want = []
    whole = [vs[:-1] for vs in totals[:-1]]
    for month, seen in zip(months, whole):
        expected = float(seen[-1])
        for age in range(len(seen) - 1, 3):
            both = [vs for vs in whole if len(vs) > age + 1]
            below = sum(vs[age] for vs in both)
            expected *= sum(vs[age + 1] for vs in both) / below if below else 1
        want.append((month, len(seen) - 1, float(seen[-1]), expected, expected - seen[-1], None if month.month == 4 else expected / 100))
    found = sorted(rows(reserves.chargeback_reserve(cohorts, CFG).select(
        "order_month", "months_observed", "received", "expected_total", F.col("outstanding").cast("double"), "expected_rate")))
    assert [f[:2] for f in found] == [w[:2] for w in want] and found[0][4] == 0
    for f, w in zip(found, want):
        assert f[2:4] == pytest.approx(w[2:4]) and f[4] == pytest.approx(w[4], abs=0.006) and f[5] == (w[5] and pytest.approx(w[5]))


def test_quarter_summaries_answer_every_range(spark):
    pick = random.Random(3)
    first, last = dt.date(2022, 1, 1), dt.date(2023, 1, 1)
    lines = [(dt.datetime(2021, 11, 1) + dt.timedelta(hours=pick.randrange(24 * 600)), pick.choice(["", "s"]) + str(pick.randrange(4000))) for _ in range(9000)]
    lines = [x for x in lines if not dt.datetime(2022, 7, 1) <= x[0] < dt.datetime(2022, 10, 1)] + [(dt.datetime(2022, 1, 1), "s"), (None, "7"), (dt.datetime(2022, 1, 1), None)]
    feed, root = table(spark, "shipment_lines", ["rdate", "serialnumber"], lines), new_folder()
    item_counts.store_quarters(spark, root, feed, first, dt.date(2022, 10, 1))
    early = folders(spark, f"{root}/*/*")
    stored = item_counts.store_quarters(spark, root, feed.where("rdate >= '2023-01-01'"), last, last)
    assert len(folders(spark, f"{root}/*/_slice=*")) == 5 and set(early) <= set(folders(spark, f"{root}/*/*"))
    found = rows(item_counts.items_over_quarter_ranges(stored, first, last))
    assert len(found) == 15
    for start, end, count, items in found:
        until = dt.date(end.year + (end.month == 10), (end.month + 2) % 12 + 1, 1)
        keys = [key.replace("s", "") for day, key in lines if day and key and start <= day.date() < until]
        keys = [key for key in keys if key]
        assert count == len(keys) and abs(items - len(set(keys))) <= 0.05 * len(set(keys))
