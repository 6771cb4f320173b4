"""Column rules and relational operators on small hand-built rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from dutyrisk.config import local_run_date, quarter_bounds
from dutyrisk.functions import labels, text
from dutyrisk.operators import relational as rel


def col_values(spark, values, typ, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {typ}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_serial_key_and_display(spark):
    got = col_values(spark, ["s12s3", "123", "S123", "s", None, ""], "string", text.serial_key)
    assert got == ["123", "123", "S123", None, None, None]
    shown = col_values(spark, ["s12s3", "S123"], "string",
                       lambda c: text.serial_display(text.serial_key(c)))
    assert shown == ["s123", "sS123"]


def test_style_code(spark):
    df = spark.createDataFrame(
        [("", "", "e 1", "sky blue"), ("", " ", "e 1", None), (" a b ", "x", "s", "c"),
         (None, " st 1 ", "s", "c")],
        "f string, p string, s string, c string",
    )
    got = [r[0] for r in df.select(
        text.resolve_style_code(F.col("f"), F.col("p"), F.col("s"), F.col("c"))).collect()]
    assert got == ["E-1SKY BLUE", None, "AB", "ST1"]


def test_staff_names(spark):
    # Made-up staff logins for the test.
    raw = ["ANN.LEE@example.com", "a.b.c", "BO RAY", " lee.ng", None, "o'hara.fenn@x.org", "2nd.x"]
    got = col_values(spark, raw, "string", text.canonical_staff_name)
    assert got == ["Ann Lee", "A B", "Bo Ray", " Lee Ng", None, "O'Hara Fenn", "2nd X"]


def test_staff_aliases(spark):
    got = col_values(
        spark, ["a.lee@example.com", " kam@x"], "string",
        lambda c: text.canonical_staff_name(c, aliases=[("A.Lee", "Ann Lee")],
                                            trimmed_aliases=[("Kam", "K Am")]),
    )
    assert got == ["Ann Lee", "K Am"]


def test_score_bucket(spark):
    vals = [Decimal("0"), Decimal("0.05"), Decimal("0.051"), Decimal("1"), Decimal("0.15"), None]
    got = col_values(spark, vals, "decimal(18,6)", labels.score_bucket)
    assert got == [Decimal("0.00"), Decimal("0.05"), Decimal("0.10"), Decimal("1.00"),
                   Decimal("0.15"), None]


def test_placeholder_dates(spark):
    d = dt.date(1970, 6, 1)
    assert col_values(spark, [d], "date", lambda c: labels.clean_placeholder_date(
        c, labels.SETTLE_FLOOR)) == [d]
    assert col_values(spark, [d], "date", lambda c: labels.clean_placeholder_date(
        c, labels.CHARGEBACK_FLOOR)) == [None]


def test_reason_label(spark):
    got = col_values(spark, ["R_F01", "r_f01", None, "ZZZ"], "string", labels.reason_label)
    assert got == ["R_F01 - Fraud", None, None, None]


def test_payment_and_gateway(spark):
    cards = ["venmo", "amazon", "amazon pay", "", None, "MasterCard", " paypal", "applepay"]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cards)], "i int, c string")
    rows = df.orderBy("i").select(
        labels.classify_payment(F.lit(None).cast("string"), F.col("c")).alias("p"),
        labels.classify_gateway(F.lit("AUTHNET"), F.col("c")).alias("g"),
    ).collect()
    assert [r.p for r in rows] == ["Visa", "Others", "Amex", "Unknown", "Others", "Master Card",
                                   "PayPal", "ApplePay"]
    assert [r.g for r in rows] == ["Authorize", "Others", "Authorize", "Unknown", "Others",
                                   "Authorize", "PayPal", "Others"]
    gip = spark.range(1).select(labels.classify_gateway(F.lit("GIP"), F.lit("Visa"))).first()[0]
    assert gip == "REACH"


def test_region(spark):
    got = col_values(spark, ["US", " US", "usa ", "U.S.A.", None, "France"], "string",
                     lambda c: labels.classify_region(c, ("us", "united states", "usa", "u.s.a.",
                                                         "u.s.a", "u.s.")))
    assert got == ["US", "INTL", "INTL", "US", "INTL", "INTL"]


def test_coverage_wildcard(spark):
    got = spark.range(1).select(
        labels.chargeback_coverage(F.lit("No"), F.lit(True), F.lit("RXF1")),
        labels.chargeback_coverage(F.lit(None).cast("string"), F.lit(False), F.lit("R_F01")),
    ).first()
    assert tuple(got) == ("Yes", "No")


def test_exposure(spark):
    from dutyrisk.plans.calibration import exposure_columns

    df = spark.createDataFrame(
        [(1, "Open", False, "R_C01"), (2, "Dropped", False, "R_C01"), (3, "Open", True, "R_F02"),
         (4, "Open", False, "R_F02")],
        "id int, status string, approved boolean, code string",
    )
    received = F.lit(100).cast("decimal(18,4)")
    rows = df.orderBy("id").select(
        *exposure_columns(received, F.col("status"), F.col("approved"), F.col("code"))).collect()
    assert [float(r.cb_at_risk) for r in rows] == [100, 0, 0, 100]


def test_run_date_and_quarters():
    assert local_run_date(now=dt.datetime(2024, 5, 2, 3, 0)) == dt.date(2024, 5, 1)
    assert quarter_bounds(dt.date(2023, 12, 31)) == (dt.date(2023, 10, 1), dt.date(2024, 1, 1))


def test_ordered_distinct_list(spark):
    df = spark.createDataFrame(
        [("t", 2, "x"), ("t", 1, "y"), ("t", 3, "x"), ("n", 1, None), ("b", 1, ""), ("b", 2, "z")],
        "g string, o int, v string",
    )
    got = {r.g: r.v_list for r in rel.ordered_distinct_list(df, "g", "v", "o").collect()}
    assert got == {"t": "y,x", "n": None, "b": ",z"}


def test_keep_unrepeated(spark):
    df = spark.createDataFrame(
        [("s1", 0), ("s1", 5), ("s2", 5), (None, 1), (None, 2), ("s3", 1), ("s3", 1)],
        "serial string, price int",
    )
    assert [tuple(r) for r in rel.keep_unrepeated(df, "serial").collect()] == [("s2", 5)]


def test_bucketed_row_number_matches_window(spark):
    from pyspark.sql import Window

    rows = []
    for i in range(3000):
        key = "hot" if i % 3 else f"k{i % 17}"
        rows.append((key, dt.datetime(2020, 1, 1) + dt.timedelta(minutes=(i * 7919) % 500),
                     i % 5, None if i % 11 == 0 else i))
    schema = T.StructType([
        T.StructField("k", T.StringType()), T.StructField("ts", T.TimestampNTZType()),
        T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType()),
    ])
    df = spark.createDataFrame(rows, schema)
    order = [rel.desc("ts"), rel.desc("a"), rel.desc("b")]
    bucket = F.unix_date(F.to_date("ts")) * 1440 + F.hour("ts") * 60 + F.minute("ts")
    got = rel.row_number_bucketed(df, ["k"], order, bucket, "rn")
    w = Window.partitionBy("k").orderBy(*[o.sort() for o in order])
    want = df.withColumn("rn", F.row_number().over(w))
    # Rows equal in every sort column may swap numbers; compare the numbers
    # each (key, sort value) group receives.
    keys = ["k", "ts", "a", "b"]
    g = got.groupBy(keys).agg(F.sort_array(F.collect_list("rn")).alias("r"))
    e = want.groupBy(keys).agg(F.sort_array(F.collect_list("rn")).alias("r"))
    assert g.exceptAll(e).count() == 0 and e.exceptAll(g).count() == 0


def test_first_row_per_key_nulls_first(spark):
    df = spark.createDataFrame(
        [("a", None, 1), ("a", dt.date(2024, 1, 1), 9), ("b", dt.date(2023, 1, 1), 2),
         ("b", dt.date(2023, 1, 1), 3)],
        "k string, d date, id int",
    )
    got = rel.first_row_per_key(df, ["k"], [rel.desc("d"), rel.desc("id")], ["d", "id"])
    assert {r.k: r.id for r in got.collect()} == {"a": 1, "b": 3}
