"""Import allocation, score calibration, score limits and invoice matching against plain versions."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dutyrisk.config import CalibrationConfig
from dutyrisk.jobs import calibration, chargebacks
from dutyrisk.plans import calibration as c
from dutyrisk.plans import fraud_scores, import_units
from dutyrisk.sources.tables import read_table

CFG = CalibrationConfig(run_date=dt.date(2024, 5, 1))
DAY = dt.date(2023, 1, 1)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_exports_use_up_the_oldest_import(spark, monkeypatch):
    monkeypatch.setattr(import_units, "BLOCK_UNITS", 3)
    pick = random.Random(5)
    exports = [(f"s{n:03d}", DAY + dt.timedelta(pick.randrange(12)), pick.choice("ABC")) for n in range(120)]
    lots = [(style, f"P{n}", DAY + dt.timedelta(pick.randrange(14)), f"E{n}", pick.randrange(7)) for style in "ABD" for n in range(9)]
    want, left = [], {lot[:2]: lot[4] for lot in lots}
    for serial, day, style in sorted(exports, key=lambda e: (e[1], e[0])):
        open_lots = [lot for lot in lots if lot[0] == style and lot[2] <= day and left[lot[:2]]]
        lot = min(open_lots, key=lambda x: (x[2], x[1]), default=None)
        if lot:
            left[lot[:2]] -= 1
        want.append((serial, day, style, *((lot[1], lot[3], lot[2]) if lot else (None,) * 3)))
    found = import_units.import_quantity_allocation(
        spark.createDataFrame(exports, "serialnumber string, exportdate date, stylecode string"),
        spark.createDataFrame(lots, "stylecode string, po_numbers string, import_date date, entry_no string, units long"))
    assert Counter(rows(found)) == Counter(want) and any(w[3] is None for w in want if w[2] == "A")


def test_dispute_rates_never_fall(spark):
    pick = random.Random(2)
    given = [(Decimal(n) / 50, 1 + pick.randrange(9)) for n in range(50)]
    given = [(score, orders, sum(pick.random() < 0.2 + float(score) / 2 for _ in range(orders))) for score, orders in given]
    outcomes = spark.createDataFrame(given, "score decimal(18,6), orders long, disputed long")
    blocks = []  # disputed, orders and scores of neighbours that share a rate
    for score, orders, disputed in given:
        blocks.append([disputed, orders, [score]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    want = {score: disputed / orders for disputed, orders, scores in blocks for score in scores}
    found = fraud_scores.calibrated_fraud_probabilities(outcomes.repartition(4)).collect()
    assert {r.score: r.probability for r in found} == pytest.approx(want)
    assert fraud_scores.calibrated_fraud_probabilities(outcomes.limit(0)).count() == 0


def test_score_outcomes_count_each_order_once(spark, odd):
    t = calibration.Inputs(spark, odd, CFG)
    disputed = {(r.invoice or "").strip(" ").lower() for r in t.latest.collect()
                if r.reasoncode and r.reasoncode[:1].lower() == "r" and r.reasoncode[2:3].lower() == "f"}
    want = defaultdict(lambda: [0, 0])
    for r in t.reviews.collect():
        scores = [s for s in r.scores or [] if s is not None]
        if r.cancelcategory == "Shipped" and scores and dt.date(2019, 1, 1) <= r.orderdate <= CFG.run_date:
            want[max(scores)][0] += 1
            want[max(scores)][1] += r.invoice.strip(" ").lower() in disputed
    found = calibration.calibrated_fraud_probabilities(spark, odd).orderBy("score").collect()
    assert {r.score: [r.orders, r.disputed] for r in found} == want and len(found) == len(want)
    rates = [r.probability for r in found]
    assert rates == sorted(rates) and sum(r.orders * r.probability for r in found) == pytest.approx(sum(r.disputed for r in found))


def test_score_limits_meet_the_target(spark, odd):
    t = calibration.Inputs(spark, odd, CFG)
    goals = {r.pfraudrange: r for r in c.band_targets(t.targets, CFG).collect()}
    groups = defaultdict(list)
    for r in c.decided_orders(t.reviews, CFG).collect():
        scores = [s for s in r.scores or [] if s is not None]
        if r.pfraudrange in goals and scores:
            groups[r.pfraudrange, "primary" if r.site == "R" else "other", "US" if r.country == "US" else "INTL"].append((max(scores), r.amount))
    want = set()
    for (band, site, region), orders in groups.items():
        rate = goals[band][f"{site}_{'domestic' if region == 'US' else 'international'}_target"]
        total, limit = sum(amount for _, amount in orders), (None,) * 3
        for score in sorted({s for s, _ in orders}):
            accepted = sum(amount for s, amount in orders if s <= score)
            if accepted >= rate * total:
                limit = score, accepted, sum(s > score for s, _ in orders)
                break
        want.add((band, site, region, rate, total, *limit))
    found = rows(calibration.acceptance_score_limits(spark, odd))
    assert set(found) == want and len(found) == len(want)


def test_one_target_row_per_band(spark, odd):
    """Orders are reported once, also where a band has several targets."""
    t = calibration.Inputs(spark, odd, CFG)
    twice = t.targets.union(t.targets.withColumn("primary_domestic_target", F.lit(0).cast("decimal(18,6)")))
    reported = c.targeted_orders(c.decided_orders(t.reviews, CFG), twice, CFG)
    assert reported.count() == c.reported_orders(t.reviews, t.targets, CFG).count() > 0
    assert reported.where("primary_domestic_target = 0").count() == 0


def test_misspelt_invoices(spark, odd):
    def errors(text):
        cuts = [(text[:n], text[n:]) for n in range(len(text) + 1)]
        letters = "abcdefghijklmnopqrstuvwxyz0123456789 -"
        return ({a + b[1:] for a, b in cuts if b} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
                | {a + x + b[1:] for a, b in cuts if b for x in letters} | {a + x + b for a, b in cuts for x in letters}) - {text}

    known = defaultdict(list)
    for r in read_table(spark, odd, "sales_orders").collect():
        known[(r.invoicenum or "").strip(" ").lower()].append(r)
    known.pop("", None)
    want = Counter()
    for r in read_table(spark, odd, "chargebacks").collect():
        given = (r.invoice or "").strip(" ").lower()
        if given and given not in known:
            want.update((r.id, r.invoice, o.transactionid, o.invoicenum, r.amount, r.currency, o.amount)
                        for other in errors(given) & set(known) for o in known[other])
    assert Counter(rows(chargebacks.misspelt_chargeback_invoices(spark, odd))) == want and want
