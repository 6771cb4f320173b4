"""Declared schemas of every input and stored table.

Inputs are read with these schemas instead of inferring them, so a missing
or retyped column fails at the scan rather than deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DateType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)
MONEY4 = T.DecimalType(18, 4)
RATE = T.DecimalType(18, 6)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


INPUTS: dict[str, T.StructType] = {
    "shipment_lines": struct(
        ("shipmentid", L), ("transactionid", S), ("invoicenum", S), ("ordertype", I),
        ("sstatus", S), ("shippingcountry", S), ("rdate", TS), ("serialnumber", S),
        ("productcode", S), ("ssales", MONEY4),
    ),
    "shipments": struct(
        ("shipmentid", L), ("transactionid", S), ("orderdate", D), ("trackingnumber", S),
        ("deliverydate", D), ("cost", MONEY), ("extrastatus", S), ("returndate", D),
        ("refunddate", D), ("verifiedby", S),
    ),
    "sales_orders": struct(
        ("transactionid", S), ("invoicenum", S), ("ordertype", I), ("shippingoption", S),
        ("amount", MONEY), ("avsresult", S), ("shippingstreet", S), ("ccstreet", S),
        ("shippingcountry", S), ("cctype", S), ("paymenttokenservice", S),
        ("paymentgatewaytype", S),
    ),
    "sites": struct(("ordertype", I), ("sitename", S), ("report_siteflag", S)),
    "countries": struct(("country", S), ("countrycode", S), ("us", I)),
    "products": struct(("code", S), ("name", S), ("isportfolio", I)),
    "inventory_items": struct(
        ("serialnumber", L), ("product", S), ("ponum", S), ("cost", MONEY),
        ("receivedate", D), ("qtyreceived", I), ("ismexicoserial", I),
    ),
    "po_items": struct(
        ("id", L), ("ponum", S), ("productcode", S), ("stylecode", S), ("stylenum", S),
        ("color", S),
    ),
    "factory_pos": struct(
        ("po_item_id", L), ("fponum", S), ("masterfponum", S), ("stylecode", S),
        ("fpostatus", S),
    ),
    "import_lines": struct(
        ("entry_no", S), ("po_numbers", S), ("stylecode", S), ("import_date", D),
        ("hs_code", S), ("hs_code2", S), ("adv_rate", RATE), ("adv_rate2", RATE),
        ("unit_1", MONEY), ("description", S),
    ),
    "filed_imports": struct(("hs_code", S)),
    "chargebacks": struct(
        ("id", L), ("invoice", S), ("status", S), ("amount", MONEY), ("currency", S),
        ("casenum", S), ("receivedate", D), ("chargebackdate", D), ("settledate", D),
        ("reason", S), ("reasoncode", S), ("cbcovered", S), ("site", S), ("entryby", S),
    ),
    # Inputs of the calibration reports that are fed by other systems.
    "object_changes": struct(("objectid", S), ("fieldname", S)),
    "order_reviews": struct(
        ("transactionid", S), ("invoice", S), ("orderdate", D), ("site", S), ("country", S),
        ("payment", S), ("gateway", S), ("cancelcategory", S), ("pfraudrange", S),
        ("amount", MONEY), ("request_verify", I), ("scores", T.ArrayType(RATE)),
        ("changed_fields", T.ArrayType(S)), ("actions", T.ArrayType(S)),
    ),
    "acceptance_targets": struct(
        ("rpt", S), ("pfraudrange", S),
        ("primary_domestic_target", RATE), ("primary_international_target", RATE),
        ("other_domestic_target", RATE), ("other_international_target", RATE),
    ),
    "monthly_costs": struct(
        ("yr", I), ("mo", I), ("site", S), ("gateway", S), ("payment", S), ("region", S),
        ("pfraud_bucket", S), ("netcb", MONEY),
    ),
    "fraud_scores": struct(("transactionid", S), ("pfraud", RATE)),
    "fx_rates": struct(("code", S), ("updatedate", D), ("name", S), ("rate", RATE)),
    "order_actions": struct(("invoice", S), ("action", S)),
}

# The 22-column layout shared by claim candidates, the claim ledger and the
# claim file.
CLAIM = struct(
    ("pull_date", D), ("exporter", S), ("exportdate", D), ("carrier", S),
    ("trackingnumber", S), ("destination", S), ("productcode", S), ("invoice", S),
    ("serialnumber", S), ("tracking2", S), ("qty", I), ("unitofmeasure", S),
    ("hs_code", S), ("hs_code2", S), ("description", S), ("exportprice", MONEY),
    ("unit_1", MONEY), ("entry_no", S), ("substituted", I), ("stylecode", S),
    ("importdescription", S), ("deliverydate", D),
)
CLAIM_COLUMNS = CLAIM.fieldNames()

ELIGIBLE = struct(
    ("sitename", S), ("invoice", S), ("transactionid", S), ("shipmentid", L),
    ("trackingnumber", S), ("sstatus", S), ("customercountry", S),
    ("customercountrycode", S), ("us", I), ("dispatchdate", D), ("exportdate", D),
    ("deliverydate", D), ("serialnumber_join", S), ("serialnumber", S),
    ("productcode", S), ("ssales", MONEY4), ("cost", MONEY), ("productname", S),
    ("isportfolio", I), ("shippingoption", S), ("rn", I),
    ("firstshipmentcountry_us", I), ("firstintlshipmentdate", TS),
    ("exportprice", MONEY), ("ponum", S), ("fponum", S), ("masterfponum", S),
    ("receivedate", D), ("stylecode", S),
)
ELIGIBLE_COLUMNS = ELIGIBLE.fieldNames()

SERIAL_STATE = struct(
    ("serial_key", S), ("latest_shipmentid", L), ("latest_rdate", TS),
    ("latest_countrycode", S), ("dispatches", L), ("firstshipmentcountry_us", I),
    ("firstintlshipmentdate", TS),
)
SERIAL_STATE_COLUMNS = SERIAL_STATE.fieldNames()
