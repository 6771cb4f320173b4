"""Fraud and chargeback calibration reports.

Three reporting tables and the steps behind them:

* ``acceptance_report``: order acceptance by month, site, payment, gateway,
  fraud-score band and outcome labels, with the target acceptance rates;
* ``monthly_calibration``: monthly chargeback cost rows beside the order
  volume of the same month and dimensions;
* ``chargeback_details``: the latest chargeback per invoice, converted,
  classified and split into received, dropped, charged back and at risk.

The reports emit numerators, denominators and targets; rates are left to
whoever reads them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dutyrisk.config import CalibrationConfig
from dutyrisk.functions.labels import (
    CHARGEBACK_FLOOR,
    SETTLE_FLOOR,
    address_match,
    chargeback_coverage,
    classify_gateway,
    classify_payment,
    classify_region,
    clean_placeholder_date,
    is_fraud_reason,
    reason_label,
    score_bucket,
    yes_no,
)
from dutyrisk.functions.text import canonical_staff_name
from dutyrisk.operators.relational import (
    asc,
    bounded_broadcast,
    desc,
    exists_flag,
    first_row_expr,
    first_row_per_key,
    ordered_distinct_list,
)

LOOKUP_ROWS = 100_000
# Chargeback statuses that close part of the received amount.
DROPPED = "Dropped"
CHARGED_BACK = "Charged back"
SHIPPED = "Shipped"
PENDING = "Pending"
# A return or refund date after this day is real; earlier ones are placeholders.
EVENT_FLOOR = "2000-01-01"


def norm_key(col: str | Column) -> Column:
    """Invoice or transaction key as the reports join it: trimmed, lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.lower(c))


# ---------------------------------------------------------------- orders


def address_changes(object_changes: DataFrame, shipments: DataFrame, cfg: CalibrationConfig) -> DataFrame:
    """Transactions with a shipping-address edit and a shipment ordered since the order start."""
    recent = shipments.where(F.col("orderdate") >= F.lit(cfg.order_start)).select(
        F.col("transactionid").alias("_tid")
    )
    return (
        object_changes.where(F.col("fieldname").isin(*cfg.address_fields))
        .join(recent, F.col("objectid") == F.col("_tid"), "left_semi")
        .select(F.col("objectid").alias("transactionid"))
        .distinct()
    )


def shipment_rollup(shipments: DataFrame) -> DataFrame:
    """Per transaction: greatest status, tracking numbers in shipment order, latest return and refund."""
    base = shipments.groupBy("transactionid").agg(
        F.max("extrastatus").alias("extrastatus"),
        F.max("returndate").alias("returndate"),
        F.max("refunddate").alias("refunddate"),
    )
    tracking = ordered_distinct_list(shipments, "transactionid", "trackingnumber", "shipmentid")
    return base.join(tracking, "transactionid", "left").select(
        "transactionid", "extrastatus", "trackingnumber_list", "returndate", "refunddate"
    )


def decided_orders(order_reviews: DataFrame, cfg: CalibrationConfig) -> DataFrame:
    """Reviewed orders since the order start that are no longer pending.

    ``primary_site`` marks the primary site (``R``) and ``domestic`` the home
    country (``US``); NULL gives 0 for either.
    """
    return order_reviews.where(
        (F.col("cancelcategory") != PENDING) & (F.col("orderdate") >= F.lit(cfg.order_start))
    ).select(
        "*",
        F.when(F.col("site") == "R", 1).otherwise(0).alias("primary_site"),
        F.when(F.col("country") == "US", 1).otherwise(0).alias("domestic"),
    )


def _shipment_outcome(shipments: DataFrame) -> DataFrame:
    """Per transaction: greatest status, return, refund and whether any tracking is set.

    The reports only ask whether the tracking list is blank, and the greatest
    tracking number is blank exactly when the list is, so no list is built.
    """
    return shipments.groupBy(F.col("transactionid").alias("_tid")).agg(
        F.max("extrastatus").alias("_status"),
        F.max("trackingnumber").alias("_tracking"),
        F.max("returndate").alias("_returndate"),
        F.max("refunddate").alias("_refunddate"),
    )


def order_outcomes(decided: DataFrame, shipments: DataFrame, changes: DataFrame,
                   cfg: CalibrationConfig) -> DataFrame:
    """Label each decided order with region, fraud status and shipment outcomes."""
    x = decided.join(_shipment_outcome(shipments), F.col("transactionid") == F.col("_tid"), "left")
    x = exists_flag(x, F.col("transactionid"), changes, "transactionid", "_address_changed")
    shipped = F.col("cancelcategory") == SHIPPED
    returned = F.col("_returndate") > F.lit(EVENT_FLOOR).cast("date")
    refunded = F.col("_refunddate") > F.lit(EVENT_FLOOR).cast("date")
    tracked = F.col("_tracking") != ""
    status = F.col("_status")
    return x.select(
        *decided.columns,
        F.year("orderdate").alias("orderyr"),
        F.month("orderdate").alias("ordermon"),
        F.when(F.col("country") == "US", "US").otherwise("INTL").alias("region"),
        F.when(status.ilike("fraud%"), "Fraud")
        .when(status.ilike("ato fraud%"), "ATO Fraud")
        .otherwise("Others")
        .alias("extrastatus"),
        yes_no(shipped, "Shipped", "Not Shipped").alias("shipped"),
        yes_no(returned, "Returned", "Not Returned").alias("returned"),
        yes_no(refunded, "Refunded", "Not Refunded").alias("refunded"),
        yes_no(shipped & tracked & ~F.col("_address_changed"), "Customer Shipped",
               "Not Customer Shipped").alias("customershipped"),
        yes_no(shipped & (returned | refunded), "Recalled", "Not Recalled").alias("recalled"),
        yes_no(shipped & tracked & F.col("_address_changed"), "Fraud Shipped",
               "Not Fraud Shipped").alias("fraudshipped"),
        F.when(F.col("_tracking") == "", 1).otherwise(0).alias("canceledbeforeshipment"),
    )


TARGET_RATES = [
    "primary_domestic_target",
    "primary_international_target",
    "other_domestic_target",
    "other_international_target",
]


def band_targets(targets: DataFrame, cfg: CalibrationConfig) -> DataFrame:
    """The report's target rates, one row per fraud-score band: the greatest where it has several."""
    return targets.where(F.col("rpt") == cfg.target_report).groupBy("pfraudrange").agg(*[F.max(c).alias(c) for c in TARGET_RATES])


def targeted_orders(orders: DataFrame, targets: DataFrame, cfg: CalibrationConfig) -> DataFrame:
    """Orders with the report's acceptance targets of their band; bands without one drop out."""
    report_targets = bounded_broadcast(band_targets(targets, cfg).withColumnRenamed("pfraudrange", "_band"), LOOKUP_ROWS)
    return orders.join(report_targets, F.col("pfraudrange") == F.col("_band"), "inner").drop("_band")


def acceptance_measures(cfg: CalibrationConfig) -> list[Column]:
    """The 14 measures: amounts and counts for all, shipped and fraud-cancelled orders,
    amount per site and region pair, and the four target rates."""
    shipped = F.col("cancelcategory") == SHIPPED
    fraud = F.col("cancelcategory").isin(*cfg.fraud_cancel_categories)
    site, dom = F.col("primary_site"), F.col("domestic")
    zero = F.lit(0)

    def amount_if(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("amount")).otherwise(zero))

    return [
        F.sum("amount").alias("amount"),
        F.count("invoice").alias("orders"),
        amount_if(shipped).alias("shippedamount"),
        F.count(F.when(shipped, F.col("invoice"))).alias("shippedorders"),
        amount_if(fraud).alias("cancelfraudamount"),
        F.count(F.when(fraud, F.col("invoice"))).alias("cancelfraudorders"),
        amount_if((site == 1) & (dom == 1)).alias("primary_domestic_amount"),
        amount_if((site == 1) & (dom == 0)).alias("primary_international_amount"),
        amount_if((site == 0) & (dom == 1)).alias("other_domestic_amount"),
        amount_if((site == 0) & (dom == 0)).alias("other_international_amount"),
        *[F.max(c).alias(c) for c in TARGET_RATES],
    ]


REPORT_KEYS = [
    "orderyr", "ordermon", "site", "payment", "gateway", "region", "extrastatus", "shipped",
    "returned", "refunded", "customershipped", "recalled", "fraudshipped",
    "canceledbeforeshipment", "pfraudrange",
]


def acceptance_report(order_reviews: DataFrame, shipments: DataFrame, object_changes: DataFrame,
                      targets: DataFrame, cfg: CalibrationConfig) -> DataFrame:
    """Order acceptance by month, site, payment, gateway, band and the nine outcome labels."""
    decided = decided_orders(order_reviews, cfg)
    changes = address_changes(object_changes, shipments, cfg)
    labelled = order_outcomes(decided, shipments, changes, cfg)
    return (
        targeted_orders(labelled, targets, cfg)
        .groupBy(*REPORT_KEYS)
        .agg(*acceptance_measures(cfg))
    )


MONTHLY_KEYS = ["orderyr", "ordermon", "sitear", "regionar", "paymentar", "gatewayar", "pfraudrange"]


def monthly_order_measures(order_reviews: DataFrame, targets: DataFrame,
                           cfg: CalibrationConfig) -> DataFrame:
    """The acceptance measures by year, month, site, region, payment, gateway and band."""
    decided = decided_orders(order_reviews, cfg)
    return (
        targeted_orders(decided, targets, cfg)
        .groupBy(
            F.year("orderdate").alias("orderyr"),
            F.month("orderdate").alias("ordermon"),
            F.col("site").alias("sitear"),
            F.when(F.col("country") == "US", "US").otherwise("INTL").alias("regionar"),
            F.col("payment").alias("paymentar"),
            F.col("gateway").alias("gatewayar"),
            "pfraudrange",
        )
        .agg(*acceptance_measures(cfg))
    )


def monthly_cost_window(monthly_costs: DataFrame, cfg: CalibrationConfig) -> DataFrame:
    """Cost rows whose month starts between the cost start and the run date, inclusive."""
    month = F.make_date(F.col("yr"), F.col("mo"), F.lit(1))
    return monthly_costs.where((month >= F.lit(cfg.cost_start)) & (month <= F.lit(cfg.run_date)))


def monthly_calibration(monthly_costs: DataFrame, order_reviews: DataFrame, targets: DataFrame,
                        cfg: CalibrationConfig) -> DataFrame:
    """Every cost row in range beside its month's order measures (NULL when none)."""
    costs = monthly_cost_window(monthly_costs, cfg)
    measures = monthly_order_measures(order_reviews, targets, cfg)
    cond = (
        (F.col("yr") == F.col("orderyr"))
        & (F.col("mo") == F.col("ordermon"))
        & (F.col("site") == F.col("sitear"))
        & (F.col("gateway") == F.col("gatewayar"))
        & (F.col("payment") == F.col("paymentar"))
        & (F.col("region") == F.col("regionar"))
        & (F.col("pfraud_bucket") == F.col("pfraudrange"))
    )
    return costs.join(measures, cond, "left")


# ---------------------------------------------------------------- staff, scores, rates


def canonical_name(col: str | Column, cfg: CalibrationConfig) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return canonical_staff_name(c, cfg.staff_aliases, cfg.staff_trimmed_aliases)


def staff_names(shipments: DataFrame, chargebacks: DataFrame, cfg: CalibrationConfig) -> DataFrame:
    """Canonical staff name of every raw verifier and entry login."""
    raw = (
        shipments.select(F.col("verifiedby").alias("raw"))
        .unionByName(chargebacks.select(F.col("entryby").alias("raw")))
        .distinct()
    )
    return raw.select("raw", canonical_name("raw", cfg).alias("canonical"))


def transaction_verifiers(shipments: DataFrame, cfg: CalibrationConfig) -> DataFrame:
    """Greatest canonical verifier name per transaction, over shipments since the history start."""
    return (
        shipments.where(F.col("orderdate") >= F.lit(cfg.history_start))
        .groupBy("transactionid")
        .agg(F.max(canonical_name("verifiedby", cfg)).alias("verifiedby"))
    )


def merged_fraud_scores(*score_tables: DataFrame) -> DataFrame:
    """Highest fraud score per transaction, however its id is spelled, over all score tables."""
    union = score_tables[0].select("transactionid", "pfraud")
    for t in score_tables[1:]:
        union = union.unionByName(t.select("transactionid", "pfraud"))
    return union.groupBy(norm_key("transactionid").alias("transactionid")).agg(F.max("pfraud").alias("pfraud"))


def fraud_score_buckets(scores: DataFrame) -> DataFrame:
    """Each transaction's fraud probability rounded up to a multiple of 0.05."""
    return scores.select("transactionid", "pfraud", score_bucket(F.col("pfraud")).alias("pfraud_ceiling"))


def daily_fx_rates(fx_rates: DataFrame) -> DataFrame:
    """One rate per currency and day: the entry with the greatest name (then rate)."""
    return first_row_per_key(fx_rates, ["code", "updatedate"], [desc("name"), desc("rate")],
                             ["name", "rate"])


CHARGEBACK_COLUMNS = [
    "id", "invoice", "status", "amount", "currency", "casenum", "receivedate", "chargebackdate",
    "settledate", "reason", "reasoncode", "cbcovered", "site", "entryby",
]


def newest_chargebacks(chargebacks: DataFrame) -> DataFrame:
    """Newest record per raw invoice: receive date descending (NULL first), then id."""
    return first_row_per_key(
        chargebacks, ["invoice"], [desc("receivedate"), desc("id")],
        [c for c in CHARGEBACK_COLUMNS if c != "invoice"],
    ).select(*CHARGEBACK_COLUMNS)


def latest_chargebacks(chargebacks: DataFrame, cfg: CalibrationConfig) -> DataFrame:
    """Newest record per non-blank invoice, kept when received between the start and the run date.

    The date test comes after choosing the newest record, so an invoice whose
    newest record is after the run date gives no row. Blank invoices are
    removed before the selection; their groups would be dropped anyway.
    """
    named = chargebacks.where(F.col("invoice").isNotNull() & (F.col("invoice") != ""))
    return newest_chargebacks(named).where(
        (F.col("receivedate") >= F.lit(cfg.chargeback_start))
        & (F.col("receivedate") <= F.lit(cfg.run_date))
    )


def hidden_future_chargebacks(chargebacks: DataFrame, cfg: CalibrationConfig) -> DataFrame:
    """Invoices hidden from the report because their newest record is after the run date."""
    named = chargebacks.where(F.col("invoice").isNotNull() & (F.col("invoice") != ""))
    in_range = (F.col("receivedate") >= F.lit(cfg.chargeback_start)) & (
        F.col("receivedate") <= F.lit(cfg.run_date)
    )
    newest = named.groupBy("invoice").agg(
        first_row_expr([desc("receivedate"), desc("id")], ["id", "receivedate"], "_n"),
        F.count(F.when(in_range, F.lit(1))).alias("hidden_records"),
    )
    return newest.where(
        (F.col("_n.receivedate") > F.lit(cfg.run_date)) & (F.col("hidden_records") > 0)
    ).select(
        "invoice",
        F.col("_n.id").alias("newest_id"),
        F.col("_n.receivedate").alias("newest_receivedate"),
        "hidden_records",
    )


def converted_chargebacks(latest: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Latest chargebacks with ``amount`` divided by the rate of their exact day, or by 1.

    Adds ``rate`` (NULL when no rate exists) and keeps the raw amount as
    ``amount_original``. A zero rate raises, as a division by zero should.
    """
    rates = bounded_broadcast(
        daily_fx_rates(fx_rates).select(
            F.col("code").alias("_code"), F.col("updatedate").alias("_day"), "rate"
        ),
        1_000_000,
    )
    joined = latest.join(
        rates, (F.col("currency") == F.col("_code")) & (F.col("receivedate") == F.col("_day")), "left"
    )
    return joined.select(
        *[c for c in CHARGEBACK_COLUMNS if c != "amount"],
        F.col("amount").alias("amount_original"),
        "rate",
        (F.col("amount") / F.coalesce(F.col("rate"), F.lit(1))).cast("decimal(18,4)").alias("amount"),
    )


def default_rate_conversions(converted: DataFrame) -> DataFrame:
    """Converted chargebacks that had no rate for their currency and day (divided by 1)."""
    return converted.where(F.col("rate").isNull()).select(
        "id", "invoice", "currency", "receivedate", "amount_original", "amount"
    )


# ---------------------------------------------------------------- chargeback details


def guarantor_approvals(orders: DataFrame, order_actions: DataFrame, cfg: CalibrationConfig) -> DataFrame:
    """Orders whose normalised invoice carries the guarantor's approval action."""
    approved = order_actions.where(F.col("action") == cfg.approval_action).select(
        norm_key("invoice").alias("_inv")
    )
    x = exists_flag(orders, norm_key("invoicenum"), approved, "_inv", "_approved")
    return x.select("transactionid", "invoicenum",
                    yes_no(F.col("_approved"), "Yes", "No").alias("guarantor_approved"))


def enriched_chargebacks(
    converted: DataFrame,
    orders: DataFrame,
    sites: DataFrame,
    scores: DataFrame,
    reviews: DataFrame,
    verifiers: DataFrame,
    order_actions: DataFrame,
    cfg: CalibrationConfig,
) -> DataFrame:
    """Each converted chargeback, once, with its order, site, score, review and verifier.

    Order and review join on the trimmed, lower-cased invoice; score and
    verifier on the trimmed, lower-cased transaction. Each lookup is first
    reduced to one row per such key: the order with the smallest transaction
    id, the highest score, a review that held the order before one that did
    not, and the greatest verifier name.
    """
    o = first_row_per_key(
        orders.withColumn("_o_inv", norm_key("invoicenum")), ["_o_inv"], [asc("transactionid")], orders.columns
    ).select("_o_inv", norm_key("transactionid").alias("_o_tid"), *[F.col(c).alias(f"o_{c}") for c in orders.columns])
    s = bounded_broadcast(
        sites.select(F.col("ordertype").alias("_s_type"), "report_siteflag"), LOOKUP_ROWS
    )
    f = scores.groupBy(norm_key("transactionid").alias("_f_tid")).agg(F.max("pfraud").alias("pfraud"))
    r = reviews.groupBy(norm_key("invoice").alias("_r_inv")).agg(F.max("request_verify").alias("held"))
    v = verifiers.groupBy(norm_key("transactionid").alias("_v_tid")).agg(F.max("verifiedby").alias("_verifier"))
    approved = order_actions.where(F.col("action") == cfg.approval_action).select(
        norm_key("invoice").alias("_a_inv")
    )
    x = (
        converted.withColumn("_cb_inv", norm_key("invoice"))
        .join(o, F.col("_cb_inv") == F.col("_o_inv"), "left")
        .join(s, F.col("o_ordertype") == F.col("_s_type"), "left")
        .join(f, F.col("_o_tid") == F.col("_f_tid"), "left")
        .join(r, F.col("_cb_inv") == F.col("_r_inv"), "left")
        .join(v, F.col("_o_tid") == F.col("_v_tid"), "left")
    )
    x = exists_flag(x, F.col("_o_inv"), approved, "_a_inv", "approved")
    return x.drop("_cb_inv", "_o_inv", "_o_tid", "_s_type", "_f_tid", "_r_inv", "_v_tid")


DETAIL_COLUMNS = [
    "invoicenum", "id", "status", "pfraud", "pfraud_ceiling", "amount", "avs",
    "billingshippingmatch", "held", "verifiedby", "casenum", "receivedate", "settledate",
    "chargebackdate", "reason", "reasoncode", "entryby", "standardized_reason_code", "site",
    "gateway", "payment", "region", "cb_received", "amount_dropped", "amount_chargedback",
    "guarantor_approved", "cbcovered", "cb_at_risk",
]


def exposure_columns(received: Column, status: Column, approved: Column, code: Column) -> list[Column]:
    """Received, dropped, charged back and at risk; at risk is 0 for an approved fraud case."""
    zero = F.lit(0).cast("decimal(18,4)")
    dropped = F.when(status == DROPPED, received).otherwise(zero)
    charged = F.when(status == CHARGED_BACK, received).otherwise(zero)
    at_risk = F.when(approved & is_fraud_reason(code), zero).otherwise(received - dropped - charged)
    return [
        received.alias("cb_received"),
        dropped.cast("decimal(18,4)").alias("amount_dropped"),
        charged.cast("decimal(18,4)").alias("amount_chargedback"),
        at_risk.cast("decimal(18,4)").alias("cb_at_risk"),
    ]


def chargeback_details(enriched: DataFrame, cfg: CalibrationConfig) -> DataFrame:
    """The 28-column chargeback report, ordered by chargeback id."""
    approved = F.col("approved")
    received, dropped, charged, at_risk = exposure_columns(
        F.col("amount"), F.col("status"), approved, F.col("reasoncode")
    )
    out = enriched.select(
        F.col("o_invoicenum").alias("invoicenum"),
        "id",
        "status",
        "pfraud",
        score_bucket(F.col("pfraud")).alias("pfraud_ceiling"),
        F.col("o_amount").alias("amount"),
        F.col("o_avsresult").alias("avs"),
        address_match(F.col("o_shippingstreet"), F.col("o_ccstreet")).alias("billingshippingmatch"),
        "held",
        F.trim(F.coalesce(F.col("_verifier"), F.lit(""))).alias("verifiedby"),
        "casenum",
        "receivedate",
        clean_placeholder_date(F.col("settledate"), SETTLE_FLOOR).alias("settledate"),
        clean_placeholder_date(F.col("chargebackdate"), CHARGEBACK_FLOOR).alias("chargebackdate"),
        "reason",
        "reasoncode",
        canonical_name("entryby", cfg).alias("entryby"),
        reason_label(F.col("reasoncode")).alias("standardized_reason_code"),
        F.coalesce(F.col("report_siteflag"), F.col("site")).alias("site"),
        classify_gateway(F.col("o_paymentgatewaytype"), F.col("o_cctype")).alias("gateway"),
        classify_payment(F.col("o_paymenttokenservice"), F.col("o_cctype")).alias("payment"),
        classify_region(F.col("o_shippingcountry"), cfg.domestic_spellings).alias("region"),
        received,
        dropped,
        charged,
        yes_no(approved, "Yes", "No").alias("guarantor_approved"),
        chargeback_coverage(F.col("cbcovered"), approved, F.col("reasoncode")).alias("cbcovered"),
        at_risk,
    )
    return out.orderBy(F.col("id").asc_nulls_last())


def chargeback_exposure(details: DataFrame) -> DataFrame:
    return details.select("id", "invoicenum", "status", "cb_received", "amount_dropped",
                          "amount_chargedback", "guarantor_approved", "cb_at_risk")


def chargeback_coverage_report(details: DataFrame) -> DataFrame:
    return details.select("id", "invoicenum", "reasoncode", "guarantor_approved", "cbcovered")


def _money_sum(col: str) -> Column:
    return F.sum(col).cast("decimal(28,4)").alias(col)


def monthly_chargeback_exposure(details: DataFrame) -> DataFrame:
    """Monthly totals by site and region: received, dropped, charged back and at risk."""
    return details.groupBy(
        F.trunc("receivedate", "month").alias("month_start"), "site", "region"
    ).agg(
        F.count(F.lit(1)).alias("chargebacks"),
        *[_money_sum(c) for c in ["cb_received", "amount_dropped", "amount_chargedback", "cb_at_risk"]],
    )


def verifier_chargeback_summary(details: DataFrame) -> DataFrame:
    """Chargebacks and amount at risk per canonical order verifier (blank when none)."""
    return details.groupBy("verifiedby").agg(
        F.count(F.lit(1)).alias("chargebacks"),
        F.count_distinct("id").alias("distinct_chargebacks"),
        _money_sum("cb_received"),
        _money_sum("cb_at_risk"),
    )


def reason_code_summary(details: DataFrame) -> DataFrame:
    """Chargeback counts and amounts per standardised reason and status."""
    return details.groupBy("standardized_reason_code", "status").agg(
        F.count(F.lit(1)).alias("chargebacks"),
        _money_sum("cb_received"),
        _money_sum("cb_at_risk"),
    )


def exposure_quantiles(details: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of the amount at risk by receive month."""
    risk = F.col("cb_at_risk").cast("double")
    return details.groupBy(F.trunc("receivedate", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(risk, 0.5, accuracy).alias("p50_at_risk"),
        F.percentile_approx(risk, 0.9, accuracy).alias("p90_at_risk"),
    )


def chargeback_rate_by_score_bucket(orders: DataFrame, scores: DataFrame, converted: DataFrame) -> DataFrame:
    """Per score bucket: scored orders, orders with a chargeback and converted amount received.

    Orders join scores on the normalised transaction, and chargebacks on the
    normalised invoice; each order counts once however many scores or
    chargebacks it has.
    """
    scored = orders.select(
        norm_key("transactionid").alias("_tid"), norm_key("invoicenum").alias("_inv")
    ).join(
        scores.groupBy(norm_key("transactionid").alias("_tid")).agg(F.max("pfraud").alias("pfraud")), "_tid"
    )
    per_invoice = converted.groupBy(norm_key("invoice").alias("_inv")).agg(
        F.sum("amount").alias("_received")
    )
    x = scored.join(per_invoice, "_inv", "left")
    return x.groupBy(score_bucket(F.col("pfraud")).alias("pfraud_ceiling")).agg(
        F.count(F.lit(1)).alias("scored_orders"),
        F.count(F.col("_received")).alias("orders_with_chargeback"),
        F.sum("_received").cast("decimal(28,4)").alias("cb_received"),
    )


# ---------------------------------------------------------------- order and chargeback labels


def billing_shipping_match(orders: DataFrame) -> DataFrame:
    return orders.select(
        "transactionid",
        address_match(F.col("ccstreet"), F.col("shippingstreet")).alias("billingshippingmatch"),
    )


def order_payment_classes(orders: DataFrame) -> DataFrame:
    return orders.select(
        "transactionid",
        classify_gateway(F.col("paymentgatewaytype"), F.col("cctype")).alias("gateway"),
        classify_payment(F.col("paymenttokenservice"), F.col("cctype")).alias("payment"),
    )


def order_regions(orders: DataFrame, cfg: CalibrationConfig) -> DataFrame:
    return orders.select(
        "transactionid",
        classify_region(F.col("shippingcountry"), cfg.domestic_spellings).alias("region"),
    )


def cleaned_chargeback_dates(chargebacks: DataFrame) -> DataFrame:
    return chargebacks.select(
        "id",
        clean_placeholder_date(F.col("settledate"), SETTLE_FLOOR).alias("settledate"),
        clean_placeholder_date(F.col("chargebackdate"), CHARGEBACK_FLOOR).alias("chargebackdate"),
    )


def reason_labels(chargebacks: DataFrame) -> DataFrame:
    return chargebacks.select("reasoncode").distinct().select(
        "reasoncode", reason_label(F.col("reasoncode")).alias("standardized_reason_code")
    )


def invoice_spelling_collisions(orders: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Normalised invoices whose spellings multiply order joins or latest records."""
    o = (
        orders.select(norm_key("invoicenum").alias("norm_invoice"), "invoicenum")
        .where(F.col("norm_invoice") != "")
        .groupBy("norm_invoice")
        .agg(F.count(F.lit(1)).alias("order_rows"),
             F.count_distinct("invoicenum").alias("order_spellings"))
    )
    c = (
        chargebacks.select(norm_key("invoice").alias("norm_invoice"), "invoice")
        .where(F.col("norm_invoice") != "")
        .groupBy("norm_invoice")
        .agg(F.count(F.lit(1)).alias("chargeback_rows"),
             F.count_distinct("invoice").alias("chargeback_spellings"))
    )
    return (
        c.join(o, "norm_invoice", "left")
        .select(
            "norm_invoice",
            F.coalesce("order_rows", F.lit(0)).alias("order_rows"),
            F.coalesce("order_spellings", F.lit(0)).alias("order_spellings"),
            "chargeback_rows",
            "chargeback_spellings",
        )
        .where((F.col("order_rows") > 1) | (F.col("chargeback_spellings") > 1))
    )


# ---------------------------------------------------------------- rates and control totals


def _month(day: str | Column) -> Column:
    return F.trunc(day, "month")


def _money(value: Column) -> Column:
    return F.coalesce(value, F.lit(0)).cast("decimal(28,2)")


def _region(country: str = "country") -> Column:
    return F.when(F.col(country) == "US", "US").otherwise("INTL")


def reported_orders(order_reviews: DataFrame, targets: DataFrame, cfg: CalibrationConfig) -> DataFrame:
    """Decided orders, each once, whose fraud-score band has a target in the report."""
    bands = targets.where(F.col("rpt") == cfg.target_report).select("pfraudrange")
    return decided_orders(order_reviews, cfg).join(bands, "pfraudrange", "left_semi")


def order_segment() -> tuple[Column, Column]:
    """The site class and region by which orders have targets."""
    return F.when(F.col("primary_site") == 1, "primary").otherwise("other").alias("site_class"), _region().alias("region")


def segment_target() -> Column:
    """The target rate of a row's site class and region, from its band's four."""
    primary, domestic = F.col("site_class") == "primary", F.col("region") == "US"
    return (
        F.when(primary & domestic, F.col("primary_domestic_target"))
        .when(primary, F.col("primary_international_target"))
        .when(domestic, F.col("other_domestic_target"))
        .otherwise(F.col("other_international_target"))
    ).cast("decimal(18,6)")


def acceptance_against_target(order_reviews: DataFrame, targets: DataFrame, cfg: CalibrationConfig) -> DataFrame:
    """Accepted share of order value beside its target, per month, band, site class and region.

    ``shortfall`` is the order value missing to the target, negative where
    the target was beaten.
    """
    goals, target = band_targets(targets, cfg), segment_target()
    accepted = F.when(F.col("cancelcategory") == SHIPPED, F.col("amount"))
    totals = reported_orders(order_reviews, targets, cfg).groupBy(
        _month("orderdate").alias("month"), "pfraudrange", *order_segment(),
    ).agg(_money(F.sum("amount")).alias("order_amount"), _money(F.sum(accepted)).alias("accepted_amount"))
    return totals.join(goals, "pfraudrange").select(
        "month", "pfraudrange", "site_class", "region", "order_amount", "accepted_amount",
        F.try_divide(F.col("accepted_amount").cast("double"), F.col("order_amount").cast("double")).alias("acceptance_rate"),
        target.alias("target_rate"),
        F.round(target * F.col("order_amount") - F.col("accepted_amount"), 2).cast("decimal(28,2)").alias("shortfall"),
    )


def net_chargeback_rates(monthly_costs: DataFrame, order_reviews: DataFrame, cfg: CalibrationConfig) -> DataFrame:
    """Net chargeback cost as a share of shipped order value, per month, site and region.

    Segments without a cost or without shipped orders are kept; a missing
    site or region is a segment of its own.
    """
    start, end = F.lit(cfg.order_start), F.last_day(F.lit(cfg.run_date))
    month = F.make_date("yr", "mo", F.lit(1))
    costs = monthly_costs.where((month >= start) & (month <= F.lit(cfg.run_date))).select(
        month.alias("month"), "site", "region", F.col("netcb").alias("cost"), F.lit(None).cast("decimal(18,2)").alias("shipped"))
    orders = order_reviews.where(
        (F.col("cancelcategory") == SHIPPED) & (F.col("orderdate") >= start) & (F.col("orderdate") <= end)
    ).select(_month("orderdate").alias("month"), "site", _region().alias("region"),
             F.lit(None).cast("decimal(18,2)").alias("cost"), F.col("amount").alias("shipped"))
    totals = costs.unionByName(orders).groupBy("month", "site", "region").agg(
        _money(F.sum("cost")).alias("net_cost"), _money(F.sum("shipped")).alias("shipped_amount"))
    rate = F.try_divide(F.col("net_cost").cast("double"), F.col("shipped_amount").cast("double"))
    return totals.withColumn("cost_rate", rate)


def _received(latest: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Latest chargebacks with ``received``, their unrounded converted amount."""
    rates = daily_fx_rates(fx_rates).select(F.col("code").alias("currency"), F.col("updatedate").alias("receivedate"), "rate")
    amount = F.col("amount").cast("double") / F.coalesce(F.col("rate").cast("double"), F.lit(1.0))
    return latest.join(rates, ["currency", "receivedate"], "left").withColumn("received", amount)


def chargeback_cohort_rates(
    order_reviews: DataFrame, latest: DataFrame, fx_rates: DataFrame, cfg: CalibrationConfig
) -> DataFrame:
    """Chargebacks of each order month by age, up to the run date's month, with running totals.

    A chargeback belongs to the month of the last order of its invoice that
    was not placed after it; one without such an order is left out.
    """
    dated = order_reviews.select(norm_key("invoice").alias("key"), "orderdate").where("key is not null").distinct()
    months = F.months_between(F.trunc(F.lit(cfg.run_date), "month"), "order_month").cast("int")
    cohorts = order_reviews.where(
        (F.col("orderdate") >= F.lit(cfg.order_start)) & (F.col("orderdate") <= F.last_day(F.lit(cfg.run_date)))
    ).groupBy(_month("orderdate").alias("order_month")).agg(
        _money(F.sum(F.when(F.col("cancelcategory") == SHIPPED, F.col("amount")))).alias("shipped_amount"))
    ages = cohorts.where(months >= 0).select("*", F.explode(F.sequence(F.lit(0), months)).alias("months_after"))
    aged = (
        _received(latest, fx_rates).withColumn("key", norm_key("invoice"))
        .join(dated, "key").where("orderdate <= receivedate")
        .groupBy("id", "receivedate", "received").agg(_month(F.max("orderdate")).alias("order_month"))
        .groupBy("order_month", F.months_between(_month("receivedate"), "order_month").cast("int").alias("months_after"))
        .agg(F.count("*").alias("chargebacks"), F.sum("received").alias("received"))
    )
    so_far = Window.partitionBy("order_month").orderBy("months_after")
    return ages.join(aged, ["order_month", "months_after"], "left").select(
        "order_month", "months_after", F.coalesce("chargebacks", F.lit(0)).alias("chargebacks"),
        F.coalesce("received", F.lit(0.0)).alias("received"), "shipped_amount",
    ).withColumn("cumulative_received", F.sum("received").over(so_far)).select(
        "order_month", "months_after", "chargebacks", "received", "cumulative_received", "shipped_amount",
        F.try_divide(F.col("cumulative_received"), F.col("shipped_amount").cast("double")).alias("cumulative_rate"))


def control_totals(
    order_reviews: DataFrame, targets: DataFrame, monthly_costs: DataFrame, latest: DataFrame, fx_rates: DataFrame,
    orders: DataFrame, order_actions: DataFrame, cfg: CalibrationConfig,
) -> DataFrame:
    """Monthly totals over the inputs of the three reports, to check a run against."""
    reported = reported_orders(order_reviews, targets, cfg).groupBy(_month("orderdate").alias("month")).agg(
        F.count("*").alias("orders"), F.sum("amount").alias("order_amount"),
        F.sum(F.when(F.col("cancelcategory") == SHIPPED, F.col("amount"))).alias("shipped_amount"))
    costs = monthly_cost_window(monthly_costs, cfg).groupBy(F.make_date("yr", "mo", F.lit(1)).alias("month")).agg(
        F.sum("netcb").alias("net_cost"))
    approved = order_actions.where(F.col("action") == cfg.approval_action).select(norm_key("invoice").alias("_a"))
    known = orders.select(norm_key("invoicenum").alias("_k")).join(approved, F.col("_k") == F.col("_a"), "left_semi")
    charged = exists_flag(_received(latest, fx_rates), norm_key("invoice"), known, "_k", "approved")
    closed = F.coalesce(F.col("status").isin(DROPPED, CHARGED_BACK), F.lit(False))
    open_amount = F.when(~closed & ~(F.col("approved") & is_fraud_reason(F.col("reasoncode"))), F.col("received"))
    charged = charged.groupBy(_month("receivedate").alias("month")).agg(
        F.count("*").alias("chargebacks"), F.sum("received").alias("received"), F.sum(open_amount).alias("at_risk"))
    return reported.join(costs, "month", "full").join(charged, "month", "full").select(
        "month", F.coalesce("orders", F.lit(0)).alias("orders"),
        *[_money(F.col(c)).alias(c) for c in ("order_amount", "shipped_amount", "net_cost")],
        F.coalesce("chargebacks", F.lit(0)).alias("chargebacks"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("received", "at_risk")])
