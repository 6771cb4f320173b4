"""Hand-built edge cases of the drawback and calibration rules."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from dutyrisk.config import CalibrationConfig, DrawbackConfig
from dutyrisk.plans import calibration as c
from dutyrisk.plans import drawback as d
from dutyrisk.sources.schemas import INPUTS

CFG = DrawbackConfig(run_date=dt.date(2024, 5, 1))
CAL = CalibrationConfig(run_date=dt.date(2024, 5, 1))


def table(spark, name, rows):
    schema = INPUTS[name]
    full = [tuple(r.get(f, None) for f in schema.fieldNames()) for r in rows]
    return spark.createDataFrame(full, schema)


def ts(y, m, day, h=12):
    return dt.datetime(y, m, day, h)


def dispatch_tables(spark, lines, receipts=()):
    shipments = [{"shipmentid": r["shipmentid"], "transactionid": "T1", "orderdate": dt.date(2022, 1, 1),
                  "trackingnumber": "TN"} for r in lines]
    return {
        "shipment_lines": table(spark, "shipment_lines", lines),
        "shipments": table(spark, "shipments", shipments),
        "sales_orders": table(spark, "sales_orders", [{"transactionid": "T1", "invoicenum": "I1",
                                                       "ordertype": 0}]),
        "sites": table(spark, "sites", [{"ordertype": 0, "sitename": "Main", "report_siteflag": "R"}]),
        "countries": table(spark, "countries", [
            {"country": "United States", "countrycode": "US", "us": 1},
            {"country": "France", "countrycode": "FR", "us": 0}]),
        "products": table(spark, "products", [{"code": " P1", "name": "Coat", "isportfolio": 1}]),
        "inventory_items": table(spark, "inventory_items", list(receipts)),
        "po_items": table(spark, "po_items", []),
        "factory_pos": table(spark, "factory_pos", []),
    }


def line(sid, serial, country, when, status="shipped"):
    return {"shipmentid": sid, "transactionid": "T1", "invoicenum": "I1", "ordertype": 0,
            "sstatus": status, "shippingcountry": country, "rdate": when, "serialnumber": serial,
            "productcode": "P1", "ssales": Decimal("10.005")}


def eligible_serials(spark, lines, receipts=()):
    out = d.build_eligible(dispatch_tables(spark, lines, receipts), CFG)
    return {r.serialnumber: r for r in out.collect()}


def test_latest_dispatch_domestic_is_not_eligible(spark):
    got = eligible_serials(spark, [line(1, "s5", "France", ts(2023, 10, 5)),
                                   line(2, "s5", "United States", ts(2023, 11, 1))])
    assert got == {}


def test_receipt_to_export_limit_is_inclusive(spark):
    receipt = {"serialnumber": 7, "product": "P1", "ponum": "PO", "receivedate": dt.date(2022, 10, 1),
               "qtyreceived": 1, "ismexicoserial": 0}
    home = line(1, "s7", "United States", ts(2022, 11, 1))
    at_365 = eligible_serials(spark, [home, line(2, "s7", "France", ts(2023, 10, 1, 23))], [receipt])
    at_366 = eligible_serials(spark, [home, line(2, "s7", "France", ts(2023, 10, 2, 1))], [receipt])
    assert "s7" in at_365 and at_366 == {}
    assert at_365["s7"].exportprice == Decimal("10.01")


def test_first_dispatch_abroad_without_receipt_is_eligible_without_style(spark):
    got = eligible_serials(spark, [line(1, "8", "France", ts(2023, 1, 5))])
    assert got["s8"].receivedate is None and got["s8"].stylecode is None


def test_first_dutiable_entry_and_highest_duty_po(spark):
    imports = table(spark, "import_lines", [
        {"entry_no": "E1", "po_numbers": "A", "stylecode": "ST 1", "import_date": dt.date(2023, 1, 5),
         "hs_code": "H1", "adv_rate": Decimal("0")},
        {"entry_no": "E2", "po_numbers": "A", "stylecode": "ST1", "import_date": dt.date(2023, 2, 5),
         "hs_code": "H1", "adv_rate": Decimal("0.10")},
        {"entry_no": "E2", "po_numbers": "B", "stylecode": "ST1", "import_date": dt.date(2023, 2, 5),
         "hs_code": "H2", "adv_rate": Decimal("0.20")},
        {"entry_no": "E2", "po_numbers": "B", "stylecode": "ST1", "import_date": dt.date(2023, 2, 5),
         "hs_code": "H3", "adv_rate": Decimal("0.05")},
    ])
    filed = table(spark, "filed_imports", [{"hs_code": "H1"}, {"hs_code": "H2"}, {"hs_code": "H3"},
                                           {"hs_code": None}])
    imp = d.build_imports(imports, filed)
    best = d.highest_duty_pos(d.first_dutiable_entries(imp.ranked), imp.ranked).collect()
    assert [(r.stylecode, r.entry_no, r.po_numbers) for r in best] == [("ST1", "E2", "B")]
    codes = sorted(r.hs_code for r in imp.substitutions.collect())
    assert codes == ["H2", "H3"]


def test_substitute_with_two_tariff_codes_never_reaches_the_claim_file(spark):
    from tests.test_drawback_state import claim_row, frame

    ledger = frame(spark, [claim_row("s1", hs="H2"), claim_row("s1", hs="H3")])
    assert d.main_claims(frame(spark, []), ledger, CFG).count() == 0


def test_outcome_labels(spark):
    reviews = table(spark, "order_reviews", [
        {"transactionid": t, "invoice": t, "orderdate": dt.date(2023, 3, 1), "site": "R",
         "country": "US", "cancelcategory": "Shipped", "pfraudrange": "1", "amount": Decimal("5")}
        for t in ("blank", "none", "mixed")
    ])
    shipments = table(spark, "shipments", [
        {"shipmentid": 1, "transactionid": "blank", "orderdate": dt.date(2023, 3, 1), "trackingnumber": ""},
        {"shipmentid": 2, "transactionid": "mixed", "orderdate": dt.date(2023, 3, 1),
         "trackingnumber": "T", "extrastatus": "Fraud hold"},
        {"shipmentid": 3, "transactionid": "mixed", "orderdate": dt.date(2023, 3, 1),
         "trackingnumber": "T", "extrastatus": "ok"},
    ])
    changes = spark.createDataFrame([], "transactionid string")
    out = {r.transactionid: r for r in c.order_outcomes(
        c.decided_orders(reviews, CAL), shipments, changes, CAL).collect()}
    assert out["blank"].canceledbeforeshipment == 1
    assert out["none"].canceledbeforeshipment == 0
    assert out["mixed"].extrastatus == "Others"
    assert out["mixed"].customershipped == "Customer Shipped"


def test_latest_chargeback_hidden_by_a_future_record(spark):
    cbs = table(spark, "chargebacks", [
        {"id": 1, "invoice": "inv1", "amount": Decimal("1"), "receivedate": dt.date(2024, 1, 1)},
        {"id": 2, "invoice": "inv1", "amount": Decimal("1"), "receivedate": dt.date(2024, 6, 1)},
        {"id": 3, "invoice": "INV1", "amount": Decimal("1"), "receivedate": dt.date(2024, 2, 1)},
        {"id": 4, "invoice": "", "amount": Decimal("1"), "receivedate": dt.date(2024, 2, 1)},
    ])
    assert [r.id for r in c.latest_chargebacks(cbs, CAL).collect()] == [3]
    hidden = c.hidden_future_chargebacks(cbs, CAL).collect()
    assert [(r.invoice, r.newest_id, r.hidden_records) for r in hidden] == [("inv1", 2, 1)]


def test_conversion_by_the_exact_day_only(spark):
    cbs = table(spark, "chargebacks", [
        {"id": 1, "invoice": "a", "amount": Decimal("100"), "currency": "EUR", "receivedate": dt.date(2024, 1, 2)},
        {"id": 2, "invoice": "b", "amount": Decimal("100"), "currency": "EUR", "receivedate": dt.date(2024, 1, 3)},
    ])
    rates = table(spark, "fx_rates", [
        {"code": "EUR", "updatedate": dt.date(2024, 1, 2), "name": "a", "rate": Decimal("0.5")},
        {"code": "EUR", "updatedate": dt.date(2024, 1, 2), "name": "b", "rate": Decimal("0.8")},
    ])
    got = {r.id: r.amount for r in c.converted_chargebacks(c.latest_chargebacks(cbs, CAL), rates).collect()}
    assert got == {1: Decimal("125.0000"), 2: Decimal("100.0000")}


def test_variant_invoice_spellings_join_the_same_order(spark):
    cbs = table(spark, "chargebacks", [
        {"id": 1, "invoice": "inv1", "amount": Decimal("10"), "receivedate": dt.date(2024, 1, 1),
         "status": "Open"},
        {"id": 2, "invoice": "INV1 ", "amount": Decimal("10"), "receivedate": dt.date(2024, 1, 1),
         "status": "Open"},
    ])
    orders = table(spark, "sales_orders", [{"transactionid": "T1", "invoicenum": "INV1", "ordertype": 0}])
    empty_scores = spark.createDataFrame([], "transactionid string, pfraud decimal(18,6)")
    enriched = c.enriched_chargebacks(
        c.converted_chargebacks(c.latest_chargebacks(cbs, CAL), table(spark, "fx_rates", [])),
        orders, table(spark, "sites", []), empty_scores, table(spark, "order_reviews", []),
        spark.createDataFrame([], "transactionid string, verifiedby string"),
        table(spark, "order_actions", []), CAL,
    )
    details = c.chargeback_details(enriched, CAL).collect()
    assert [(r.id, r.invoicenum, r.verifiedby) for r in details] == [(1, "INV1", ""), (2, "INV1", "")]


def test_cost_window_and_unmatched_months(spark):
    costs = table(spark, "monthly_costs", [
        {"yr": 2017, "mo": 6, "site": "R", "gateway": "g", "payment": "p", "region": "US",
         "pfraud_bucket": "1"},
        {"yr": 2018, "mo": 3, "site": "R", "gateway": "g", "payment": "p", "region": "US",
         "pfraud_bucket": "1"},
    ])
    out = c.monthly_calibration(costs, table(spark, "order_reviews", []),
                                table(spark, "acceptance_targets", []), CAL).collect()
    assert [(r.yr, r.mo, r.orders) for r in out] == [(2018, 3, None)]
