"""Calibration results on small hand-worked rows, and the storing of slices."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dutyrisk.config import CalibrationConfig
from dutyrisk.plans import calibration as c
from dutyrisk.sources.schemas import INPUTS
from dutyrisk.sources.sinks import SlicedTable

CFG = CalibrationConfig(run_date=dt.date(2024, 5, 1))
DAY = dt.date(2024, 2, 10)


def table(spark, name, *rows):
    """Rows given by their set columns; the others are null."""
    fields = INPUTS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], INPUTS[name])


def review(invoice, amount, day=DAY, category="Shipped", **more):
    return dict(transactionid=f"t{invoice}", invoice=invoice, orderdate=day, site="R", country="US",
                cancelcategory=category, pfraudrange="00-05", amount=Decimal(amount)) | more


def chargeback(number, invoice, amount, **more):
    return dict(id=number, invoice=invoice, amount=Decimal(amount), currency="USD", receivedate=DAY) | more


def details(spark, chargebacks, orders, scores=(), reviews=(), rates=()):
    latest = c.latest_chargebacks(table(spark, "chargebacks", *chargebacks), CFG)
    converted = c.converted_chargebacks(latest, table(spark, "fx_rates", *rates))
    verifiers = spark.createDataFrame([], "transactionid string, verifiedby string")
    enriched = c.enriched_chargebacks(
        converted, table(spark, "sales_orders", *orders), table(spark, "sites"), table(spark, "fraud_scores", *scores),
        table(spark, "order_reviews", *reviews), verifiers, table(spark, "order_actions"), CFG)
    return c.chargeback_details(enriched, CFG).collect()


def test_spelling_variants_do_not_repeat_a_chargeback(spark):
    orders = [dict(transactionid="T2", invoicenum="inv1 "), dict(transactionid="T1", invoicenum="INV1")]
    scores = [dict(transactionid="T1", pfraud=Decimal("0.1")), dict(transactionid=" t1", pfraud=Decimal("0.3"))]
    reviews = [review("INV1", "1", request_verify=0), review(" inv1", "1", request_verify=1)]
    (row,) = details(spark, [chargeback(1, "INV1", "5")], orders, scores, reviews)
    assert (row.invoicenum, row.pfraud, row.held, row.cb_received) == ("INV1", Decimal("0.3"), 1, 5)


def test_merged_scores_have_one_row_per_transaction(spark):
    scores = table(spark, "fraud_scores", dict(transactionid="A", pfraud=Decimal("0.2")),
                   dict(transactionid="a ", pfraud=Decimal("0.7")))
    assert [tuple(r) for r in c.merged_fraud_scores(scores).collect()] == [("a", Decimal("0.7"))]


def test_rate_by_score_bucket_counts_an_order_once(spark):
    orders = table(spark, "sales_orders", dict(transactionid="T1", invoicenum="I1"), dict(transactionid="T2", invoicenum="I2"))
    scores = table(spark, "fraud_scores", *[dict(transactionid=t, pfraud=Decimal("0.02")) for t in ("T1", "t1", "T2")])
    latest = table(spark, "chargebacks", chargeback(1, "I1", "8", currency="EUR"), chargeback(2, "i1", "1"))
    rates = table(spark, "fx_rates", dict(code="EUR", updatedate=DAY, name="close", rate=Decimal("2")))
    (row,) = c.chargeback_rate_by_score_bucket(orders, scores, c.converted_chargebacks(latest, rates)).collect()
    assert (row.scored_orders, row.orders_with_chargeback, row.cb_received) == (2, 1, 5)


def targets(spark):
    names = c.TARGET_RATES
    return table(spark, "acceptance_targets", dict(rpt="CB", pfraudrange="00-05") | dict(zip(names, map(Decimal, ("0.9", "0.8", "0.7", "0.6")))))


def test_acceptance_against_target(spark):
    reviews = table(spark, "order_reviews", review("1", "60"), review("2", "40", category="Cancelled Other"),
                    review("3", "10", site=None, country=None), review("4", "5", category="Pending"),
                    review("5", "5", category=None), review("6", "5", pfraudrange="No score"))
    rows = {r.site_class: r for r in c.acceptance_against_target(reviews, targets(spark), CFG).collect()}
    assert (rows["primary"].acceptance_rate, rows["primary"].shortfall) == (0.6, 30)
    assert (rows["other"].region, rows["other"].target_rate, rows["other"].shortfall) == ("INTL", Decimal("0.6"), -4)


def test_net_chargeback_rates_keep_one_sided_segments(spark):
    cost = dict(yr=2024, mo=2, site="R", region="US", netcb=Decimal("6"))
    costs = table(spark, "monthly_costs", cost, cost | dict(site=None, netcb=Decimal("-1")), cost | dict(mo=6))
    reviews = table(spark, "order_reviews", review("1", "60"), review("2", "40", country=None), review("3", "9", category=None))
    found = {(r.site, r.region): (r.net_cost, r.shipped_amount, r.cost_rate) for r in c.net_chargeback_rates(costs, reviews, CFG).collect()}
    assert found == {("R", "US"): (6, 60, 0.1), (None, "US"): (-1, 0, None), ("R", "INTL"): (0, 40, 0.0)}


def test_cohorts_count_chargebacks_by_age(spark):
    reviews = table(spark, "order_reviews", review("1", "50"), review(" 1", "50", day=dt.date(2024, 4, 1)))
    latest = table(spark, "chargebacks", chargeback(1, "1", "5", receivedate=dt.date(2024, 3, 31)), chargeback(2, "9", "5"))
    rows = c.chargeback_cohort_rates(reviews, latest, table(spark, "fx_rates"), CFG).orderBy("order_month", "months_after").collect()
    assert [(r.order_month.month, r.months_after, r.chargebacks, r.cumulative_rate) for r in rows] == [
        (2, 0, 0, 0.0), (2, 1, 1, 0.1), (2, 2, 1 - 1, 0.1), (2, 3, 0, 0.1), (4, 0, 0, 0.0), (4, 1, 0, 0.0)]


def test_control_totals(spark):
    approved = table(spark, "order_actions", dict(invoice="i1", action="Guarantor Approved"))
    latest = table(spark, "chargebacks", chargeback(1, "I1", "5", reasoncode="R_F01"), chargeback(2, "I2", "7", reasoncode="R_F01"),
                   chargeback(3, "I3", "9", status="Dropped"))
    costs = table(spark, "monthly_costs", dict(yr=2023, mo=1, netcb=Decimal("2")))
    rows = c.control_totals(
        table(spark, "order_reviews", review("1", "60")), targets(spark), costs, latest, table(spark, "fx_rates"),
        table(spark, "sales_orders", dict(transactionid="T", invoicenum="I1 ")), approved, CFG).orderBy("month").collect()
    assert [tuple(r)[1:] for r in rows] == [(0, 0, 0, 2, 0, 0.0, 0.0), (1, 60, 60, 0, 3, 21.0, 7.0)]


def test_a_failed_replacement_leaves_the_old_slice(spark):
    stored = SlicedTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), T.StructType([T.StructField("n", T.LongType())]))
    assert stored.read().count() == 0
    stored.replace("a", spark.range(3).toDF("n"))
    stored.replace("b", spark.range(1).toDF("n"))
    with pytest.raises(Exception, match="stopped"):
        stored.replace("a", spark.range(5).select(F.raise_error(F.lit("stopped")).cast("long").alias("n")))
    assert (stored.read("a").count(), stored.read().count()) == (3, 4)
    stored.replace("a", stored.read("a").union(stored.read("a")))
    assert stored.read("a").count() == 6
    stored.replace("a", spark.range(0).toDF("n"))
    assert (stored.read("a").count(), stored.read().count()) == (0, 1)


def test_several_slices_switch_at_once_and_others_stay(spark):
    stored = SlicedTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), T.StructType([T.StructField("n", T.LongType())]))
    tens = F.floor(F.col("n") / 10).cast("string")
    stored.replace_each(["0", "1", "2"], spark.range(30).toDF("n"), tens, "first")
    untouched = stored.read("2").inputFiles()
    stored.replace_each(["0", "1"], spark.range(12, 15).toDF("n"), tens)
    assert sorted(r.n for r in stored.read().collect()) == [12, 13, 14, *range(20, 30)]
    assert stored.read("2").inputFiles() == untouched and stored.read("0").count() == 0
    assert stored.loaded("first") and not stored.loaded("second")


def test_conversions_without_a_rate(spark):
    rows = [chargeback(1, "A", "8", currency="EUR"), chargeback(2, "B", "8", currency="EUR", receivedate=dt.date(2024, 2, 11)),
            chargeback(3, "C", "5"), chargeback(4, "D", "5", currency=None)]
    rates = table(spark, "fx_rates", dict(code="EUR", updatedate=DAY, name="Euro", rate=Decimal("0.5")))
    converted = c.converted_chargebacks(table(spark, "chargebacks", *rows), rates)
    assert {r.id: r.amount for r in converted.collect()} == {1: 16, 2: 8, 3: 5, 4: 5}
    assert {(r.id, r.amount_original, r.amount) for r in c.default_rate_conversions(converted).collect()} == {(2, 8, 8), (3, 5, 5), (4, 5, 5)}


def test_guarantor_approvals_match_any_spelling(spark):
    orders = table(spark, "sales_orders", *[dict(transactionid=f"T{n}", invoicenum=i) for n, i in enumerate(("INV1", "INV2", None))])
    actions = table(spark, "order_actions", *[dict(invoice=" inv1", action=CFG.approval_action)] * 2,
                    dict(invoice="INV2", action="Called"), dict(action=CFG.approval_action))
    assert sorted(tuple(r) for r in c.guarantor_approvals(orders, actions, CFG).select("transactionid", "guarantor_approved").collect()) == [
        ("T0", "Yes"), ("T1", "No"), ("T2", "No")]


def test_chargeback_summaries(spark):
    money = ("cb_received", "amount_dropped", "amount_chargedback", "cb_at_risk")
    march = dt.date(2024, 3, 1)
    rows = [(1, DAY, "R", "US", "Ann", "Fraud", "Dropped", "10", "10", "0", "0"), (2, DAY, "R", "US", "Ann", "Fraud", None, "5", "0", "0", "5"),
            (3, DAY, "R", None, "", "Fraud", None, "7", "0", "0", "7"), (4, march, "R", "US", "", None, None, None, "0", "0", None)]
    given = spark.createDataFrame(rows, "id long, receivedate date, site string, region string, verifiedby string,"
                                  " standardized_reason_code string, status string, " + ", ".join(f"{m} string" for m in money))
    given = given.withColumns({m: F.col(m).cast("decimal(18,4)") for m in money})

    def found(df):
        return {tuple(r) for r in df.collect()}

    february = dt.date(2024, 2, 1)
    assert found(c.monthly_chargeback_exposure(given)) == {
        (february, "R", "US", 2, 15, 10, 0, 5), (february, "R", None, 1, 7, 0, 0, 7), (march, "R", "US", 1, None, 0, 0, None)}
    assert found(c.verifier_chargeback_summary(given)) == {("Ann", 2, 2, 15, 5), ("", 2, 2, 7, 7)}
    assert found(c.reason_code_summary(given)) == {("Fraud", "Dropped", 1, 10, 0), ("Fraud", None, 2, 12, 12), (None, None, 1, None, None)}
    assert found(c.exposure_quantiles(given)) == {(february, 3, 5.0, 7.0), (march, 1, None, None)}
    assert c.exposure_quantiles(given.limit(0)).count() == 0
