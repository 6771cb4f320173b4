"""Duty-drawback export claims.

An item imported with duty and later exported can have that duty refunded.
These jobs find serialised items whose latest dispatch left the country,
trace each to the customs entry it was imported on, and keep a quarterly
claim file in which no item is claimed twice.

Every function here is pure: DataFrames and a config in, a DataFrame out.
``run_quarter`` and ``backfill`` add the stored ledger and claim file.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dutyrisk.config import DrawbackConfig
from dutyrisk.functions.text import (
    remove_spaces,
    resolve_style_code,
    serial_display,
    serial_key,
)
from dutyrisk.operators.relational import (
    asc,
    bounded_broadcast,
    desc,
    first_row_expr,
    first_row_per_key,
    keep_unrepeated,
    packed_row,
    row_number_bucketed,
)
from dutyrisk.sources.schemas import CLAIM_COLUMNS, ELIGIBLE_COLUMNS

# Lookup tables with a fixed, small number of rows are broadcast once their
# row count is checked against this bound.
LOOKUP_ROWS = 100_000

ENRICHED_COLUMNS = [
    "shipmentid", "transactionid", "invoice", "sitename", "trackingnumber", "sstatus",
    "customercountry", "customercountrycode", "us", "rdate", "dispatchdate", "exportdate",
    "deliverydate", "serialnumber_join", "serialnumber", "productcode", "ssales", "cost",
    "productname", "isportfolio", "shippingoption",
]

# Order of a serial's dispatches, earliest first; the latest dispatch is the
# last row under it. The remaining columns break ties deterministically.
DISPATCH_ORDER = ["rdate", "shipmentid", "productname", "isportfolio", "customercountrycode"]


def _ts(day: dt.date) -> Column:
    return F.lit(day).cast("timestamp_ntz")


def in_range(col: str | Column, start: dt.date, end: dt.date) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return (c >= F.lit(start)) & (c < F.lit(end))


# ---------------------------------------------------------------- dispatches


def serial_keys(lines: DataFrame) -> DataFrame:
    """Each distinct raw serial with its join key, display form and usability."""
    key = serial_key(F.col("serialnumber"))
    return (
        lines.select("serialnumber")
        .distinct()
        .select(
            "serialnumber",
            key.alias("serial_key"),
            serial_display(key).alias("display"),
            key.isNotNull().alias("usable"),
        )
    )


def enriched_dispatches(
    lines: DataFrame,
    shipments: DataFrame,
    orders: DataFrame,
    sites: DataFrame,
    countries: DataFrame,
    products: DataFrame,
    cfg: DrawbackConfig,
) -> DataFrame:
    """Dispatch lines since the history start joined to shipment, order and lookups.

    Shipments are joined to orders first (both are smaller than the lines).
    Country and site lookups are broadcast after a size check, and come last so
    that no shuffle carries their columns. Products come last of the others: an
    item's dispatches share one, so whatever groups them by item finds them together. Orders,
    shipments and products grow with the business and compress well, so a
    small file can hold far more rows than the driver should gather: they are
    always joined by a shuffle.
    """
    key = serial_key(F.col("serialnumber"))
    usable = (
        lines.where(F.col("rdate") >= _ts(cfg.history_start))
        .withColumn("serialnumber_join", key)
        .where(F.col("serialnumber_join").isNotNull())
    )
    shipment_order = shipments.select(
        "shipmentid",
        F.col("transactionid").alias("_order_tid"),
        "trackingnumber",
        "deliverydate",
        "cost",
    ).join(
        orders.select(F.col("transactionid").alias("_order_tid"), "shippingoption").hint("merge"),
        "_order_tid",
        "inner",
    )
    site = bounded_broadcast(sites.select("ordertype", "sitename"), LOOKUP_ROWS)
    country = bounded_broadcast(
        countries.select(
            F.col("country").alias("_country"), "countrycode", F.col("us").alias("_us")
        ),
        LOOKUP_ROWS,
    )
    product = products.select(
        F.upper(F.trim("code")).alias("_code"),
        F.col("name").alias("productname"),
        "isportfolio",
    )
    joined = (
        usable.join(shipment_order.hint("merge"), "shipmentid", "inner")
        .join(product.hint("merge"), F.col("productcode") == F.col("_code"), "left")
        .join(site, "ordertype", "left")
        .join(country, F.col("shippingcountry") == F.col("_country"), "left")
    )
    dispatch = F.to_date("rdate")
    return joined.select(
        "shipmentid",
        "transactionid",
        F.col("invoicenum").alias("invoice"),
        "sitename",
        "trackingnumber",
        "sstatus",
        F.col("shippingcountry").alias("customercountry"),
        F.col("countrycode").alias("customercountrycode"),
        F.col("_us").alias("us"),
        "rdate",
        dispatch.alias("dispatchdate"),
        F.date_add(dispatch, cfg.export_lag_days).alias("exportdate"),
        "deliverydate",
        "serialnumber_join",
        serial_display(F.col("serialnumber_join")).alias("serialnumber"),
        "productcode",
        "ssales",
        "cost",
        "productname",
        "isportfolio",
        "shippingoption",
    )


def first_dispatch() -> Column:
    """A struct whose minimum is a serial's first dispatch, with its ``us`` flag in ``_row``."""
    return packed_row([asc(c) for c in DISPATCH_ORDER], ["us"])[0]


def latest_dispatch(columns: Sequence[str] | None = None) -> Column:
    """A struct whose maximum is a serial's latest dispatch, in ``_row``, which breaks ties.

    ``_row`` holds the whole dispatch unless ``columns`` names what is needed.
    """
    every = [c for c in ENRICHED_COLUMNS if c != "serialnumber_join"]
    return packed_row([desc(c) for c in DISPATCH_ORDER], columns or every)[0]


def latest_claimable_dispatch(cfg: DrawbackConfig) -> Column:
    """``latest_dispatch`` with a NULL in ``_row.claimable`` unless date, country and product allow a claim.

    Dispatches that tie for the latest agree in these, so the same one is chosen.
    """
    dispatch = F.struct(*[c for c in ENRICHED_COLUMNS if c != "serialnumber_join"])
    allowed = (F.col("us") == 0) & (F.col("isportfolio") == 1) & in_range("exportdate", cfg.eligible_start, cfg.eligible_end)
    return packed_row([desc(c) for c in DISPATCH_ORDER], [F.when(allowed, dispatch).alias("claimable")])[0]


def date_abroad() -> Column:
    """Time of a dispatch that did not stay in the home country."""
    return F.when(F.coalesce(F.col("us"), F.lit(-1)) != 1, F.col("rdate"))


def serial_summary(enriched: DataFrame, columns: Sequence[str] | None = None, claimable: DrawbackConfig | None = None) -> DataFrame:
    """One row per serial key: latest dispatch, first-dispatch flag, first abroad.

    Pure aggregation, so a placeholder serial carrying a large share of all
    lines is reduced map-side. Columns: ``serialnumber_join``, ``latest``
    (struct of the latest dispatch row, or of its ``columns``), ``dispatches``,
    ``firstshipmentcountry_us``, ``firstintlshipmentdate``. With ``claimable``,
    ``latest`` is NULL where its date, country or product rules out a claim.
    """
    latest = F.max(latest_dispatch(columns))["_row"] if claimable is None else F.max(latest_claimable_dispatch(claimable))["_row"]["claimable"]
    return enriched.groupBy("serialnumber_join").agg(
        latest.alias("latest"),
        F.count(F.lit(1)).alias("dispatches"),
        F.min(first_dispatch())["_row"]["us"].alias("firstshipmentcountry_us"),
        F.coalesce(F.min(date_abroad()), F.min("rdate")).alias("firstintlshipmentdate"),
    )


def run_date_of(col: str | Column) -> Column:
    """The first day after a date's quarter, on which the quarter's run takes place."""
    return F.add_months(quarter_start_of(col), 3)


def serial_summary_as_of_runs(enriched: DataFrame, cfg: DrawbackConfig) -> DataFrame:
    """``serial_summary`` as the quarterly runs found it, for serials whose latest dispatch is an export of the run's quarter.

    A run knows the dispatches before its date. So a serial has one summary per
    quarter in which it was dispatched, and that one stands until the run after
    its next dispatch. All runs are served by one pass over the dispatches.
    """
    by_run = enriched.groupBy("serialnumber_join", run_date_of(F.to_date("rdate")).alias("_known")).agg(
        F.max(latest_claimable_dispatch(cfg))["_row"]["claimable"].alias("latest"),
        F.count(F.lit(1)).alias("dispatches"),
        F.min(first_dispatch())["_row"]["us"].alias("_us"),
        F.min(date_abroad()).alias("_abroad"),
        F.min("rdate").alias("_any"),
    ).withColumn("latest", F.when(is_export(F.col("latest"), cfg), F.col("latest")))  # others are only counted from here on
    order = Window.partitionBy("serialnumber_join").orderBy("_known")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return by_run.select(
        "serialnumber_join", "latest",
        F.sum("dispatches").over(so_far).alias("dispatches"),
        F.first("_us").over(so_far).alias("firstshipmentcountry_us"),
        F.coalesce(F.min("_abroad").over(so_far), F.first("_any").over(so_far)).alias("firstintlshipmentdate"),
        F.lead("_known").over(order).alias("_next"),
    ).where(F.col("latest").isNotNull() & (F.col("_next").isNull() | (run_date_of("latest.exportdate") < F.col("_next")))).drop("_next")


def serial_history(enriched: DataFrame) -> DataFrame:
    """Every dispatch with its recency rank and the serial's first-dispatch columns.

    ``rn`` numbers a serial's dispatches latest first. Rows are sorted within
    a minute, minutes counted within a day and days within the serial, so a
    hot serial is spread over many tasks; its first-dispatch flag and first
    time abroad are reduced the same way.
    """
    ties = [c for c in ENRICHED_COLUMNS if c not in DISPATCH_ORDER and c != "serialnumber_join"]
    order = [desc(c) for c in DISPATCH_ORDER] + [desc(c, nulls_first=False) for c in ties]
    minute = F.unix_date(F.to_date("rdate")) * 1440 + F.hour("rdate") * 60 + F.minute("rdate")
    ranked = row_number_bucketed(
        enriched, ["serialnumber_join"], order, minute, "rn", buckets_per_span=1440,
        totals={
            "_first": (F.min(first_dispatch()), F.min),
            "_abroad": (F.min(date_abroad()), F.min),
            "_any": (F.min("rdate"), F.min),
        },
        null_keys=False,
    )
    return ranked.select(
        *ENRICHED_COLUMNS, "rn",
        F.col("_first._row.us").alias("firstshipmentcountry_us"),
        F.coalesce("_abroad", "_any").alias("firstintlshipmentdate"),
    )


def latest_dispatches(summary: DataFrame) -> DataFrame:
    """The rank-1 row of ``serial_history`` for every serial, from ``serial_summary``."""
    return summary.select(
        *[
            F.col(c) if c == "serialnumber_join" else F.col(f"latest.{c}").alias(c)
            for c in ENRICHED_COLUMNS
        ],
        F.lit(1).alias("rn"),
        "firstshipmentcountry_us",
        "firstintlshipmentdate",
        "dispatches",
    )


# ---------------------------------------------------------------- receipts


def po_style_codes(po_items: DataFrame, factory_pos: DataFrame) -> DataFrame:
    """Style code of every PO line and each of its factory orders, any status."""
    fpo = factory_pos.select(
        F.col("po_item_id").alias("_fpo_id"), "fponum", F.col("stylecode").alias("_f_style")
    )
    return po_items.join(fpo, F.col("id") == F.col("_fpo_id"), "left").select(
        F.col("id").alias("po_item_id"),
        "fponum",
        resolve_style_code(F.col("_f_style"), F.col("stylecode"), F.col("stylenum"), F.col("color"))
        .alias("stylecode"),
    )


def _origin_of_master(master: Column) -> Column:
    tail = F.right(F.upper(F.trim(master)), F.lit(3))
    return F.when(tail.isin("-US", "-MX"), tail).otherwise(F.lit("-US"))


def inventory_provenance(
    inventory: DataFrame, po_items: DataFrame, factory_pos: DataFrame, cfg: DrawbackConfig
) -> DataFrame:
    """Single-unit receipts traced to their PO line and a received factory order.

    The factory order must come from the item's origin: ``-MX`` for an item
    flagged as a Mexico serial, else ``-US``; a master PO without a known
    suffix counts as ``-US``. Orders grow with the receipts, so none are broadcast.
    """
    items = inventory.where(
        (F.col("receivedate") >= F.lit(cfg.receipt_start)) & (F.col("qtyreceived") == 1)
    ).select(
        "serialnumber",
        "cost",
        "ponum",
        "receivedate",
        F.upper(F.trim("ponum")).alias("_po"),
        F.upper(F.trim("product")).alias("_product"),
        F.when(F.col("ismexicoserial") == 1, "-MX").otherwise("-US").alias("_origin"),
    )
    lines = po_items.select(
        F.col("id").alias("_po_item"),
        F.upper(F.trim("ponum")).alias("_po"),
        F.upper(F.trim("productcode")).alias("_product"),
        F.col("stylecode").alias("_po_style"),
        "stylenum",
        "color",
    )
    received = factory_pos.where(F.col("fpostatus") == "Received").select(
        F.col("po_item_id").alias("_fpo_item"),
        "fponum",
        "masterfponum",
        F.col("stylecode").alias("_f_style"),
        _origin_of_master(F.col("masterfponum")).alias("_f_origin"),
    )
    joined = items.join(lines.hint("merge"), ["_po", "_product"], "left").join(
        received.hint("merge"),
        (F.col("_po_item") == F.col("_fpo_item")) & (F.col("_origin") == F.col("_f_origin")),
        "left",
    )
    return joined.select(
        F.col("serialnumber").cast("string").alias("serialnumber"),
        "cost",
        "ponum",
        "fponum",
        "masterfponum",
        "receivedate",
        resolve_style_code(
            F.col("_f_style"), F.col("_po_style"), F.col("stylenum"), F.col("color")
        ).alias("stylecode"),
    ).distinct()


def is_export(dispatch: Column, cfg: DrawbackConfig) -> Column:
    """Whether a dispatch, given as a struct, is a shipped portfolio export of the eligibility range."""
    return (
        (dispatch["us"] == 0)
        & (dispatch["sstatus"] == "shipped")
        & (dispatch["isportfolio"] == 1)
        & in_range(dispatch["exportdate"], cfg.eligible_start, cfg.eligible_end)
    )


def _sent_abroad(lines: DataFrame, countries: DataFrame, cfg: DrawbackConfig) -> DataFrame:
    """Dispatch lines with ``_abroad``: true for those that left the country in the eligibility range, else NULL or false."""
    abroad = countries.where(F.col("us") == 0).select(F.col("country").alias("shippingcountry")).distinct()
    in_time = in_range(F.date_add(F.to_date("rdate"), cfg.export_lag_days), cfg.eligible_start, cfg.eligible_end)
    return lines.join(bounded_broadcast(abroad.withColumn("_abroad", F.lit(True)), LOOKUP_ROWS), "shippingcountry", "left").withColumn(
        "_abroad", F.col("_abroad") & in_time)


def exported_serials(lines: DataFrame, countries: DataFrame, cfg: DrawbackConfig) -> DataFrame:
    """Keys, in ``_exported``, of the serials shipped abroad in the eligibility range at least once.

    No other serial can be an eligible export.
    """
    return (
        _sent_abroad(lines, countries, cfg).where(F.col("_abroad") & (F.col("sstatus") == "shipped"))
        .select(serial_key(F.col("serialnumber")).alias("_exported"))
        .where(F.col("_exported").isNotNull())
        .distinct()
    )


#: Columns of a dispatch line that matter only if the dispatch itself can be claimed.
CLAIMED_LINE_COLUMNS = ["transactionid", "invoicenum", "ordertype", "sstatus", "ssales"]


def lines_of_exported_serials(lines: DataFrame, exported: DataFrame, countries: DataFrame, cfg: DrawbackConfig) -> DataFrame:
    """All dispatch lines of the given serials, as far as their eligible exports depend on them.

    Lines at home or outside the eligibility range only tell which dispatch was first
    or latest, so their ``CLAIMED_LINE_COLUMNS`` are NULL and need not be shuffled.
    """
    kept = _sent_abroad(lines, countries, cfg).withColumns(
        {c: F.when(F.col("_abroad"), F.col(c)) for c in CLAIMED_LINE_COLUMNS}).select(*lines.columns)
    # An inner join, as a semi join would move below the columns just emptied.
    return kept.join(exported.hint("merge"), serial_key(F.col("serialnumber")) == F.col("_exported")).drop("_exported")


def eligible_exports(summary: DataFrame, provenance: DataFrame, cfg: DrawbackConfig, received_before_run: bool = False) -> DataFrame:
    """Each serial's latest dispatch when it is a claimable international export.

    The latest dispatch must be abroad, ``shipped``, a portfolio product and
    inside the eligibility range; the item's first dispatch must also be
    abroad, or its first dispatch abroad at most the receipt-to-export limit
    after receipt. The per-serial columns are computed over all dispatches
    before these filters. With ``received_before_run``, only receipts before the
    run of the export's quarter count.
    """
    candidates = latest_dispatches(summary.where(is_export(F.col("latest"), cfg))).drop("dispatches")
    prov = provenance.select(
        F.col("serialnumber").alias("_prov_serial"),
        "ponum",
        "fponum",
        "masterfponum",
        "receivedate",
        F.col("stylecode").alias("_prov_style"),
    )
    same_item = F.col("serialnumber_join") == F.col("_prov_serial")
    if received_before_run:
        same_item &= F.col("receivedate") < run_date_of("exportdate")
    joined = candidates.join(prov.hint("merge"), same_item, "left").where(
        (F.col("firstshipmentcountry_us") == 0)
        | (
            F.datediff(F.to_date("firstintlshipmentdate"), F.col("receivedate"))
            <= cfg.receipt_to_export_days
        )
    )
    return joined.select(
        *[c for c in ELIGIBLE_COLUMNS[:23]],
        F.round("ssales", 2).cast("decimal(18,2)").alias("exportprice"),
        "ponum",
        "fponum",
        "masterfponum",
        "receivedate",
        F.when(F.col("isportfolio") == 1, F.col("_prov_style")).otherwise(F.lit("")).alias(
            "stylecode"
        ),
    ).distinct()


# ---------------------------------------------------------------- customs entries


IMPORT_ORDER = ["import_date", "entry_no", "hs_code", "hs_code2", "adv_rate", "adv_rate2",
                "unit_1", "description"]


def filed_import_lines(import_lines: DataFrame, filed_imports: DataFrame) -> DataFrame:
    """Customs lines whose tariff code has been filed, style spaces removed."""
    filed = bounded_broadcast(
        filed_imports.where(F.col("hs_code").isNotNull()).distinct(), LOOKUP_ROWS
    )
    return import_lines.join(filed, "hs_code", "left_semi").withColumn("stylecode", remove_spaces(F.col("stylecode")))


def rank_import_lines(lines: DataFrame) -> DataFrame:
    """Filed customs lines ranked newest first per style and PO."""
    ranked = row_number_bucketed(
        lines,
        ["stylecode", "po_numbers"],
        [desc(c) for c in IMPORT_ORDER],
        F.unix_date("import_date"),
        "rn",
    )
    return ranked.select(
        "entry_no", "po_numbers", "stylecode", "import_date", "hs_code", "hs_code2",
        "adv_rate", "adv_rate2", "unit_1", "description", "rn",
    )


def first_dutiable_entries(ranked: DataFrame) -> DataFrame:
    """Per style, the earliest entry (by import date, then entry number) with duty above 0."""
    return (
        ranked.where(F.col("adv_rate") > 0)
        .groupBy("stylecode")
        .agg(first_row_expr([asc("import_date"), asc("entry_no")], ["entry_no"], "_e"))
        .select("stylecode", F.col("_e.entry_no").alias("entry_no"))
    )


def highest_duty_pos(first_entries: DataFrame, ranked: DataFrame) -> DataFrame:
    """Within each style's first dutiable entry, the PO with the highest duty rate."""
    lines = ranked.select("stylecode", "entry_no", "adv_rate", "po_numbers")
    return (
        first_entries.where(F.col("stylecode").isNotNull())
        .join(lines.hint("merge"), ["stylecode", "entry_no"], "inner")
        .groupBy("stylecode", "entry_no")
        .agg(first_row_expr([desc("adv_rate"), desc("po_numbers")], ["po_numbers"], "_p"))
        .select("stylecode", "entry_no", F.col("_p.po_numbers").alias("po_numbers"))
    )


def substitution_map(best_pos: DataFrame, ranked: DataFrame) -> DataFrame:
    """For each chosen entry, style and PO, the highest-rate line per tariff code.

    A pair with no matching line (a NULL PO, for instance) keeps one row with
    NULL import fields.
    """
    lines = ranked.select(
        F.col("stylecode").alias("_r_style"),
        F.col("po_numbers").alias("_r_po"),
        F.col("entry_no").alias("_r_entry"),
        "hs_code", "hs_code2", "adv_rate", "adv_rate2", "unit_1", "description",
    )
    cond = (
        (F.col("stylecode") == F.col("_r_style"))
        & (F.col("po_numbers") == F.col("_r_po"))
        & (F.col("entry_no") == F.col("_r_entry"))
    )
    order = [desc(c) for c in ["adv_rate", "hs_code2", "adv_rate2", "unit_1", "description"]]
    fields = ["hs_code2", "adv_rate", "adv_rate2", "unit_1", "description"]
    return (
        best_pos.join(lines.hint("merge"), cond, "left")
        .groupBy("stylecode", "entry_no", "hs_code")
        .agg(first_row_expr(order, fields, "_m"))
        .select(
            "entry_no", "stylecode", "hs_code",
            *[F.col(f"_m.{c}").alias(c) for c in fields],
        )
    )


# ---------------------------------------------------------------- matching


def claim_layout(df: DataFrame, substituted: int) -> DataFrame:
    """The 22 claim columns from an export and its pull date, joined to its import line (``i_`` columns)."""
    return df.select(
        "pull_date",
        F.col("sitename").alias("exporter"),
        "exportdate",
        F.lit("Air").alias("carrier"),
        "trackingnumber",
        F.col("customercountrycode").alias("destination"),
        "productcode",
        "invoice",
        "serialnumber",
        F.lit("").alias("tracking2"),
        F.lit(1).alias("qty"),
        F.lit("PCS").alias("unitofmeasure"),
        F.col("i_hs_code").alias("hs_code"),
        F.col("i_hs_code2").alias("hs_code2"),
        F.col("productname").alias("description"),
        "exportprice",
        F.col("i_unit_1").alias("unit_1"),
        F.col("i_entry_no").alias("entry_no"),
        F.lit(substituted).alias("substituted"),
        "stylecode",
        F.col("i_description").alias("importdescription"),
        "deliverydate",
    )


def pulled_exports(eligible: DataFrame, cfg: DrawbackConfig, pull_date: Column | None = None) -> DataFrame:
    """The exports to claim with their pull date: the run date unless an expression is given."""
    return quarter_exports(eligible, cfg).withColumn("pull_date", F.lit(cfg.run_date) if pull_date is None else pull_date)


def quarter_exports(eligible: DataFrame, cfg: DrawbackConfig) -> DataFrame:
    return eligible.where(
        (F.col("isportfolio") == 1) & in_range("exportdate", cfg.quarter_start, cfg.quarter_end)
    )


def _import_side(df: DataFrame, *keys: str) -> DataFrame:
    cols = ["hs_code", "hs_code2", "unit_1", "entry_no", "description"]
    return df.select(*keys, *[F.col(c).alias(f"i_{c}") for c in cols])


def _known_to_run(lookup: DataFrame) -> tuple[list[str], Column]:
    """Columns of a customs lookup that tell which runs use a row, and whether the run of a pull date does; all do without such columns."""
    dates = [c for c in ("known_from", "known_until") if c in lookup.columns]
    return dates, (F.col("pull_date") >= F.col(dates[0])) & (F.col("pull_date") < F.col(dates[1])) if dates else F.lit(True)


def direct_matches(eligible: DataFrame, ranked: DataFrame, cfg: DrawbackConfig, pull_date: Column | None = None) -> DataFrame:
    """The quarter's exports matched to the newest filed line of their master PO and style."""
    dates, known = _known_to_run(ranked)
    newest = _import_side(
        ranked.where(F.col("rn") == 1).withColumnRenamed("stylecode", "_i_style"),
        "po_numbers",
        "_i_style",
        *dates,
    )
    matched = pulled_exports(eligible, cfg, pull_date).join(
        newest.hint("merge"),
        (F.col("masterfponum") == F.col("po_numbers"))
        & (F.col("stylecode") == F.col("_i_style")) & known,
        "inner",
    )
    return claim_layout(matched, 0)


def substituted_matches(
    eligible: DataFrame, substitutions: DataFrame, direct: DataFrame, cfg: DrawbackConfig, pull_date: Column | None = None
) -> DataFrame:
    """Exports without a direct match in their pull, claimed through their style's substitution map."""
    matched_serials = direct.select("serialnumber", "pull_date").distinct()
    dates, known = _known_to_run(substitutions)
    mapped = _import_side(substitutions.withColumnRenamed("stylecode", "_i_style"), "_i_style", *dates)
    rows = (
        pulled_exports(eligible, cfg, pull_date)
        .join(matched_serials.hint("merge"), ["serialnumber", "pull_date"], "left_anti")
        .join(mapped.hint("merge"), (F.col("stylecode") == F.col("_i_style")) & known, "inner")
    )
    return claim_layout(rows, 1).distinct()


def claim_candidates(direct: DataFrame, substituted: DataFrame) -> DataFrame:
    """Direct and substituted matches together, repeats kept."""
    return direct.select(*CLAIM_COLUMNS).unionByName(substituted.select(*CLAIM_COLUMNS))


# ---------------------------------------------------------------- ledger and claim file


def ledger_slice(ledger: DataFrame, candidates: DataFrame, cfg: DrawbackConfig) -> DataFrame:
    """Candidate rows that reload the run date's slice of the claim ledger.

    Deferred destinations stay out, and so do serials the kept ledger rows
    already hold with an export date before the quarter.
    """
    kept = ledger.where(~F.coalesce(F.col("pull_date") == F.lit(cfg.run_date), F.lit(False)))
    earlier = (
        kept.where(F.col("exportdate") < F.lit(cfg.quarter_start)).select("serialnumber").distinct()
    )
    return (
        candidates.where(
            (F.col("pull_date") == F.lit(cfg.run_date))
            & in_range("exportdate", cfg.quarter_start, cfg.quarter_end)
            & F.col("destination").isNotNull()
            & ~F.col("destination").isin(*cfg.deferred)
        )
        .join(earlier.hint("merge"), "serialnumber", "left_anti")
        .select(*CLAIM_COLUMNS)
    )


def claim_ledger_load(ledger: DataFrame, candidates: DataFrame, cfg: DrawbackConfig) -> DataFrame:
    """The whole ledger after reloading the run date's slice."""
    kept = ledger.where(~F.coalesce(F.col("pull_date") == F.lit(cfg.run_date), F.lit(False)))
    return kept.select(*CLAIM_COLUMNS).unionByName(ledger_slice(ledger, candidates, cfg))


LEDGER_CHANGES = T.StructType([
    T.StructField("load", T.IntegerType()),
    T.StructField("pull_date", T.DateType()),
    T.StructField("quarter_start", T.DateType()),
    *(T.StructField(f"rows_{change}", T.LongType()) for change in ("added", "removed", "kept")),
])


def ledger_changes(before: DataFrame, after: DataFrame, load: int, cfg: DrawbackConfig) -> DataFrame:
    """Rows that a reload added to the run date's slice, removed from it and kept, per export quarter.

    Rows are told apart by serial, export date and customs line; repeats count.
    """
    same = ["serialnumber", "exportdate", "entry_no", "hs_code"]
    sides = [side.select(*same, F.lit(old).alias("_old"), F.lit(1 - old).alias("_new")) for side, old in ((before, 1), (after, 0))]
    counts = sides[0].unionByName(sides[1]).groupBy(*same).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    old, new = F.col("_old"), F.col("_new")
    return counts.groupBy(quarter_start_of("exportdate").alias("quarter_start")).agg(
        F.sum(F.greatest(new - old, F.lit(0))).alias("rows_added"),
        F.sum(F.greatest(old - new, F.lit(0))).alias("rows_removed"),
        F.sum(F.least(old, new)).alias("rows_kept"),
    ).select(F.lit(load).alias("load"), F.lit(cfg.run_date).alias("pull_date"), "quarter_start", "rows_added", "rows_removed", "rows_kept")


def _valid_claim(df: DataFrame) -> DataFrame:
    return df.where((F.col("exportprice") > 0) & (F.col("trackingnumber") != ""))


def main_claims(claim_file: DataFrame, ledger: DataFrame, cfg: DrawbackConfig) -> DataFrame:
    """This pull's non-deferred rows that go into the quarter of the claim file.

    Every row of a serial that occurs more than once is dropped first; then
    serials filed for an earlier quarter and rows without a positive price or
    a tracking number are left out.
    """
    pulled = ledger.where(
        in_range("exportdate", cfg.quarter_start, cfg.quarter_end)
        & (F.col("pull_date") == F.lit(cfg.run_date))
        & F.col("destination").isNotNull()
        & ~F.col("destination").isin(*cfg.deferred)
    ).select(*CLAIM_COLUMNS)
    filed_before = (
        claim_file.where(F.col("exportdate") < F.lit(cfg.quarter_start))
        .select("serialnumber")
        .distinct()
    )
    return _valid_claim(
        keep_unrepeated(pulled, "serialnumber").join(filed_before.hint("merge"), "serialnumber", "left_anti")
    )


def main_claims_publish(claim_file: DataFrame, ledger: DataFrame, cfg: DrawbackConfig) -> DataFrame:
    """The whole claim file after replacing the quarter with ``main_claims``."""
    outside = claim_file.where(
        ~F.coalesce(in_range("exportdate", cfg.quarter_start, cfg.quarter_end), F.lit(False))
    )
    return outside.select(*CLAIM_COLUMNS).unionByName(main_claims(claim_file, ledger, cfg))


def special_claims(claim_file: DataFrame, ledger: DataFrame, cfg: DrawbackConfig) -> DataFrame:
    """Special-destination rows of the quarter, from any pull, to append to the claim file.

    A serial pulled on two days counts as repeated and is dropped; serials
    already anywhere in the claim file are skipped.
    """
    pulled = ledger.where(
        in_range("exportdate", cfg.quarter_start, cfg.quarter_end)
        & F.col("destination").isin(*cfg.special)
    ).select(*CLAIM_COLUMNS)
    filed = claim_file.select("serialnumber").distinct()
    return _valid_claim(keep_unrepeated(pulled, "serialnumber").join(filed.hint("merge"), "serialnumber", "left_anti"))


def quarter_start_of(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "quarter")


def ledger_special_audit(ledger: DataFrame, cfg: DrawbackConfig) -> DataFrame:
    """Per export quarter, special-destination rows, distinct serials and pull dates."""
    return (
        ledger.where(F.col("destination").isin(*cfg.special))
        .groupBy(quarter_start_of("exportdate").alias("quarter_start"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("serialnumber").alias("serials"),
            F.count_distinct("pull_date").alias("pull_dates"),
        )
        .orderBy(F.col("quarter_start").asc_nulls_last())
    )


def claim_extract(claim_file: DataFrame, cfg: DrawbackConfig) -> DataFrame:
    """The quarter's claim file for filing, by export date, invoice and serial."""
    return (
        claim_file.where(in_range("exportdate", cfg.quarter_start, cfg.quarter_end))
        .select(*CLAIM_COLUMNS)
        .orderBy(
            F.col("exportdate").asc_nulls_last(),
            F.col("invoice").asc_nulls_last(),
            F.col("serialnumber").asc_nulls_last(),
        )
    )


def duplicate_claim_audit(candidates: DataFrame, pull_date: dt.date) -> DataFrame:
    """Candidate rows per serial, tariff code and pull date, largest first."""
    groups = (
        candidates.where(F.col("pull_date") == F.lit(pull_date))
        .groupBy("serialnumber", "hs_code", "pull_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_serial = groups.groupBy(F.col("serialnumber").alias("_serial")).agg(
        F.sum("n").alias("serial_rows")
    )
    return (
        groups.join(per_serial, F.col("serialnumber").eqNullSafe(F.col("_serial")), "inner")
        .select("serialnumber", "hs_code", "pull_date", "n", "serial_rows")
        .orderBy(F.col("n").desc())
    )


def claim_period_selection(eligible: DataFrame, cfg: DrawbackConfig) -> DataFrame:
    """Eligible exports under the two alternative claim periods.

    ``quarter_catchup``: the quarter, plus special destinations from the
    catch-up start. ``rolling``: from the month start five years before the
    run date up to the start of the quarter before the run date's quarter.
    """
    run = cfg.run_date
    rolling_start = dt.date(run.year - 5, run.month, 1)
    q_start = dt.date(run.year, 3 * ((run.month - 1) // 3) + 1, 1)
    prev_q = dt.date(q_start.year - (q_start.month == 1), (q_start.month - 4) % 12 + 1, 1)
    cols = ["serialnumber", "shipmentid", "exportdate", "customercountrycode"]
    catchup = eligible.where(
        in_range("exportdate", cfg.quarter_start, cfg.quarter_end)
        | (
            in_range("exportdate", cfg.catchup_start, cfg.quarter_start)
            & F.col("customercountrycode").isin(*cfg.special)
        )
    ).select(*cols, F.lit("quarter_catchup").alias("selection"))
    rolling = eligible.where(in_range("exportdate", rolling_start, prev_q)).select(
        *cols, F.lit("rolling").alias("selection")
    )
    return catchup.unionByName(rolling).distinct()


# ---------------------------------------------------------------- assembled stages


@dataclass
class Imports:
    """Quarter-independent customs tables, shared by the matching steps."""

    ranked: DataFrame
    substitutions: DataFrame


def build_substitutions(filed: DataFrame) -> DataFrame:
    """The substitution map of filed customs lines, ranked or not."""
    return substitution_map(highest_duty_pos(first_dutiable_entries(filed), filed), filed)


def build_imports(import_lines: DataFrame, filed_imports: DataFrame) -> Imports:
    filed = filed_import_lines(import_lines, filed_imports)
    return Imports(ranked=rank_import_lines(filed), substitutions=build_substitutions(filed))


def build_imports_as_of_runs(import_lines: DataFrame, filed_imports: DataFrame) -> Imports:
    """``build_imports`` as quarterly runs found it, each by the customs lines dated before its run date.

    Runs from ``known_from`` until before ``known_until`` use a row. ``ranked`` holds
    the lines that ranked first in some run. A style's first dutiable entry stays
    the first, so ``substitutions`` only changes with the lines of that entry.
    """
    known_from = run_date_of("import_date")
    filed = filed_import_lines(import_lines, filed_imports).where(F.col("import_date").isNotNull())

    def known_until(*keys: str) -> Column:
        return F.lead("known_from", 1, dt.date(9999, 12, 31)).over(Window.partitionBy(*keys).orderBy("known_from"))

    keys = ["stylecode", "po_numbers"]
    newest = first_row_per_key(
        filed.where(F.col("stylecode").isNotNull() & F.col("po_numbers").isNotNull()).withColumn("known_from", known_from),
        [*keys, "known_from"], [desc(c) for c in IMPORT_ORDER], ["entry_no", "hs_code", "hs_code2", "unit_1", "description"])
    ranked = newest.withColumns({"known_until": known_until(*keys), "rn": F.lit(1)})

    chosen = filed.join(first_dutiable_entries(filed).hint("merge"), ["stylecode", "entry_no"], "left_semi")
    changes = chosen.select(F.col("stylecode").alias("_style"), known_from.alias("known_from")).distinct().withColumn("known_until", known_until("_style"))
    by_change = chosen.join(changes.hint("merge"), (F.col("stylecode") == F.col("_style")) & (known_from <= F.col("known_from")))
    # After each change a style counts as one of its own.
    mapped = build_substitutions(by_change.withColumn("stylecode", F.struct("stylecode", "known_from", "known_until")))
    return Imports(ranked=ranked, substitutions=mapped.select("stylecode.*", *[c for c in mapped.columns if c != "stylecode"]))


def build_eligible(tables: dict[str, DataFrame], cfg: DrawbackConfig, as_of_run: Collection[str] = (),
                   only: DataFrame | None = None) -> DataFrame:
    """Eligible exports; for the tables in ``as_of_run``, each by the rows that the run of its quarter knew.

    These can be ``shipment_lines``, known by dispatch, and ``inventory_items``, by receipt. As
    of its runs, a serial can be exported in several quarters. ``only`` is a table of one column
    with the serial keys to look at. Lines and receipts of serials that were never exported are not joined.
    """
    exported = exported_serials(tables["shipment_lines"], tables["countries"], cfg)
    if only is not None:
        exported = exported.join(only.hint("merge"), F.col("_exported") == F.col(only.columns[0]), "left_semi")
    enriched = enriched_dispatches(
        lines_of_exported_serials(tables["shipment_lines"], exported, tables["countries"], cfg), tables["shipments"],
        tables["sales_orders"], tables["sites"], tables["countries"], tables["products"], cfg,
    )
    receipts = tables["inventory_items"].join(
        exported.hint("merge"), F.col("serialnumber").cast("string") == F.col("_exported"), "left_semi")
    provenance = inventory_provenance(receipts, tables["po_items"], tables["factory_pos"], cfg)
    summary = serial_summary_as_of_runs(enriched, cfg) if "shipment_lines" in as_of_run else serial_summary(enriched, claimable=cfg)
    return eligible_exports(summary, provenance, cfg, "inventory_items" in as_of_run)


def build_candidates(eligible: DataFrame, imports: Imports, cfg: DrawbackConfig, pull_date: Column | None = None) -> DataFrame:
    """Claim candidates, pulled on the run date or on that given for each export."""
    direct = direct_matches(eligible, imports.ranked, cfg, pull_date)
    substituted = substituted_matches(eligible, imports.substitutions, direct, cfg, pull_date)
    return claim_candidates(direct, substituted)
