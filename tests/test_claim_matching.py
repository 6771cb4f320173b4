"""Matching exports to customs lines and loading claims, on hand-worked rows."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from dutyrisk.config import DrawbackConfig, quarter_bounds
from dutyrisk.plans import drawback as d
from dutyrisk.sources.schemas import ELIGIBLE, INPUTS
from dutyrisk.sources.tables import read_tables

CFG = DrawbackConfig(run_date=dt.date(2024, 5, 1))


def frame(spark, schema, *rows):
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def export(serial, style, po, day=dt.date(2023, 11, 5)):
    return dict(serialnumber=f"s{serial}", serialnumber_join=serial, stylecode=style, masterfponum=po, fponum=po,
                exportdate=day, dispatchdate=day, customercountrycode="GB", us=0, isportfolio=1,
                exportprice=Decimal("10"), trackingnumber="TN", receivedate=dt.date(2023, 1, 1), rn=1)


def line(entry, po, style, day, rate, code="H1"):
    return dict(entry_no=entry, po_numbers=po, stylecode=style, import_date=day, hs_code=code, adv_rate=Decimal(rate), description="X")


def test_direct_match_wins_over_substitution(spark):
    """s1 has its own PO's entry, s2 only its style's, and s3 neither."""
    eligible = frame(spark, ELIGIBLE, export("1", "A", "P1-US"), export("2", "A", "P9"), export("3", "Z", "P1-US"),
                     export("4", "A", "P1-US", dt.date(2023, 8, 1)))
    imports = d.build_imports(
        frame(spark, INPUTS["import_lines"], line("E1", "P1-US", "A", dt.date(2021, 1, 1), "0.1"),
              line("E2", "P1-US", "A", dt.date(2022, 1, 1), "0.2")),
        frame(spark, INPUTS["filed_imports"], dict(hs_code="H1")))
    found = {(r.serialnumber, r.entry_no, r.substituted) for r in d.build_candidates(eligible, imports, CFG).collect()}
    assert found == {("s1", "E2", 0), ("s2", "E1", 1)}


def test_one_build_serves_all_runs_as_of_their_dates(spark, sf0001):
    """Each run matches its exports as if it had ranked the customs lines that it knew on its own."""
    tables = read_tables(spark, sf0001, ["import_lines", "filed_imports"])
    styles = [(r.stylecode, r.po_numbers) for r in d.filed_import_lines(*tables.values()).select("stylecode", "po_numbers").distinct().collect()]
    shared = d.build_imports_as_of_runs(*tables.values())
    found = 0
    for start, end in map(quarter_bounds, (dt.date(2021, 1, 1), dt.date(2022, 4, 1), dt.date(2023, 10, 1))):
        eligible = frame(spark, ELIGIBLE, *(export(f"{n}{other}", style, po + other, start) for n, (style, po) in enumerate(styles)
                                            if style and po for other in ("", "x")))
        cfg = DrawbackConfig(run_date=end, quarter_start=start, quarter_end=end)
        known = d.build_imports(tables["import_lines"].where(F.col("import_date") < F.lit(end)), tables["filed_imports"])
        own = Counter(d.build_candidates(eligible, known, cfg).collect())
        assert own == Counter(d.build_candidates(eligible, shared, cfg).collect())
        found += len({row.substituted for row in own})
    assert found == 6


def test_lines_that_cannot_be_claimed_keep_what_ranks_them(spark):
    """A dispatch at home or outside the eligibility range still counts as first or latest, but its claim columns stay behind."""
    day = dt.datetime(2019, 5, 1), dt.datetime(2023, 5, 1)
    lines = frame(spark, INPUTS["shipment_lines"], *(
        dict(shipmentid=n, transactionid=f"T{n}", invoicenum=f"I{n}", ordertype=1, sstatus="shipped", shippingcountry=to, rdate=at,
             serialnumber=serial, productcode="P", ssales=Decimal(5)) for n, (serial, at, to) in enumerate(
            [("s1", day[0], "X"), ("1", day[1], "X"), ("s2", day[0], "X"), ("s1", day[1], "Home")])))
    countries = spark.createDataFrame([("X", "XX", 0), ("Home", "HH", 1)], "country string, countrycode string, us int")
    exported = d.exported_serials(lines, countries, CFG)
    assert [r[0] for r in exported.collect()] == ["1"]
    kept = {r.shipmentid: (r.transactionid, r.invoicenum, r.ordertype, r.sstatus, r.ssales, r.productcode, r.shippingcountry, r.rdate)
            for r in d.lines_of_exported_serials(lines, exported, countries, CFG).collect()}
    assert kept == {0: (None,) * 5 + ("P", "X", day[0]), 1: ("T1", "I1", 1, "shipped", Decimal(5), "P", "X", day[1]),
                    3: (None,) * 5 + ("P", "Home", day[1])}
