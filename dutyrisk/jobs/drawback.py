"""Drawback jobs as entry points: ``job(spark, base_dir) -> DataFrame``.

``base_dir`` holds one Parquet table per input (``<base_dir>/<name>.parquet``).
Jobs that keep state write it under a fresh folder below the session's
``spark.checkpoint.dir``, which on a cluster must be shared storage.
Parameters are the defaults of ``DrawbackConfig`` with the run date fixed to
``RUN_DATE`` unless a caller passes its own config.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyrisk.config import DrawbackConfig
from dutyrisk.plans import drawback as d
from dutyrisk.plans import drawback_audits as audits
from dutyrisk.plans import drawback_run as run
from dutyrisk.plans import import_units, item_counts
from dutyrisk.sources.schemas import CLAIM_COLUMNS, ELIGIBLE_COLUMNS
from dutyrisk.sources.sinks import checkpoint_root, replace_table
from dutyrisk.sources.tables import DRAWBACK_INPUTS, read_table, read_tables

# Default run date: claims for the 2023Q4 quarter pulled on 2024-05-01.
RUN_DATE = dt.date(2024, 5, 1)


def default_config() -> DrawbackConfig:
    return DrawbackConfig(run_date=RUN_DATE)


def state_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one job's state below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/dutyrisk/{job}-{uuid.uuid4().hex[:12]}"


def _tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, base_dir, DRAWBACK_INPUTS)


def _enriched(spark: SparkSession, base_dir: str, cfg: DrawbackConfig, claims: DataFrame | None = None) -> DataFrame:
    """Joined dispatches, of the claimed items alone if claims are given."""
    t = _tables(spark, base_dir)
    lines = t["shipment_lines"] if claims is None else audits.lines_of_claims(t["shipment_lines"], claims)
    return d.enriched_dispatches(
        lines, t["shipments"], t["sales_orders"], t["sites"], t["countries"],
        t["products"], cfg,
    )


def _provenance(spark: SparkSession, base_dir: str, cfg: DrawbackConfig) -> DataFrame:
    t = _tables(spark, base_dir)
    return d.inventory_provenance(t["inventory_items"], t["po_items"], t["factory_pos"], cfg)


def _filed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return d.filed_import_lines(read_table(spark, base_dir, "import_lines"), read_table(spark, base_dir, "filed_imports"))


# ---------------------------------------------------------------- stateless steps


def serial_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return d.serial_keys(read_table(spark, base_dir, "shipment_lines"))


def enriched_dispatches(spark: SparkSession, base_dir: str) -> DataFrame:
    return _enriched(spark, base_dir, default_config())


def serial_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbers the joined dispatches, which are stored first because counting reads them too."""
    path = f"{state_folder(spark, 'serial_history')}/enriched_dispatches"
    replace_table(_enriched(spark, base_dir, default_config()), path)
    return d.serial_history(spark.read.parquet(path))


def po_style_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return d.po_style_codes(read_table(spark, base_dir, "po_items"),
                            read_table(spark, base_dir, "factory_pos"))


def inventory_provenance(spark: SparkSession, base_dir: str) -> DataFrame:
    return _provenance(spark, base_dir, default_config())


def _eligible(spark: SparkSession, base_dir: str, cfg: DrawbackConfig) -> DataFrame:
    return d.build_eligible(_tables(spark, base_dir), cfg).select(*ELIGIBLE_COLUMNS)


def eligible_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the eligible-exports table and return what was written."""
    path = f"{state_folder(spark, 'eligible_exports')}/eligible_exports"
    replace_table(_eligible(spark, base_dir, default_config()), path)
    return spark.read.parquet(path)


def ranked_import_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return d.rank_import_lines(_filed_lines(spark, base_dir))


def first_dutiable_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return d.first_dutiable_entries(_filed_lines(spark, base_dir))


def highest_duty_pos(spark: SparkSession, base_dir: str) -> DataFrame:
    filed = _filed_lines(spark, base_dir)
    return d.highest_duty_pos(d.first_dutiable_entries(filed), filed)


def substitution_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return d.build_substitutions(_filed_lines(spark, base_dir))


def _prepared(spark: SparkSession, base_dir: str, job: str,
              cfg: DrawbackConfig) -> tuple[run.Prepared, run.StatePaths]:
    paths = run.StatePaths(state_folder(spark, job))
    return run.prepare(spark, _tables(spark, base_dir), paths, cfg), paths


def direct_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    cfg = default_config()
    prep, _ = _prepared(spark, base_dir, "direct_matches", cfg)
    return d.direct_matches(prep.eligible, prep.imports.ranked, cfg)


def substituted_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    cfg = default_config()
    prep, _ = _prepared(spark, base_dir, "substituted_matches", cfg)
    direct = d.direct_matches(prep.eligible, prep.imports.ranked, cfg)
    return d.substituted_matches(prep.eligible, prep.imports.substitutions, direct, cfg)


def claim_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the claim-candidates table for the default quarter and return it."""
    cfg = default_config()
    prep, paths = _prepared(spark, base_dir, "claim_candidates", cfg)
    replace_table(d.build_candidates(prep.eligible, prep.imports, cfg), paths.candidates)
    return spark.read.parquet(paths.candidates).select(*CLAIM_COLUMNS)


def duplicate_claim_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    cfg = default_config()
    return d.duplicate_claim_audit(claim_candidates(spark, base_dir), cfg.run_date)


def claim_period_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    cfg = default_config()
    prep, _ = _prepared(spark, base_dir, "claim_period_selection", cfg)
    return d.claim_period_selection(prep.eligible, cfg)


def unmatched_quarter_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    cfg = default_config()
    prep, paths = _prepared(spark, base_dir, "unmatched_quarter_exports", cfg)
    replace_table(d.build_candidates(prep.eligible, prep.imports, cfg), paths.candidates)
    candidates = spark.read.parquet(paths.candidates)
    return audits.unmatched_quarter_exports(prep.eligible, candidates, prep.imports.ranked, cfg)


def import_quantity_allocation(spark: SparkSession, base_dir: str) -> DataFrame:
    cfg = default_config()
    lots = import_units.import_lots(_filed_lines(spark, base_dir), _provenance(spark, base_dir, cfg))
    exports = import_units.styled_exports(eligible_exports(spark, base_dir))
    return import_units.import_quantity_allocation(exports, lots)


def top_export_destinations(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.top_export_destinations(_eligible(spark, base_dir, default_config()))


def receipt_export_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.receipt_export_lag_quantiles(_eligible(spark, base_dir, default_config()))


def dispatch_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Set aside failing dispatch lines in a quarantine table and return it."""
    t = _tables(spark, base_dir)
    report = audits.dispatch_quality_report(
        t["shipment_lines"], t["shipments"], t["sales_orders"], t["countries"], t["products"],
        default_config(),
    )
    path = f"{state_folder(spark, 'dispatch_quarantine')}/dispatch_quarantine"
    replace_table(report, path)
    return spark.read.parquet(path)


def serial_dispatch_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.serial_dispatch_hotspots(read_table(spark, base_dir, "shipment_lines"))


# ---------------------------------------------------------------- stored state


def drawback_quarterly_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """One run for the default quarter from empty state; the quarter's claim-file rows."""
    result = run.run_quarter(spark, _tables(spark, base_dir),
                             state_folder(spark, "drawback_quarterly_run"), default_config())
    return result.claims


def claim_ledger_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole ledger after a run of the default quarter from empty state."""
    result = run.run_quarter(spark, _tables(spark, base_dir),
                             state_folder(spark, "claim_ledger_load"), default_config())
    return result.ledger


def main_claims_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """The claim file as the main publish leaves it (before special claims)."""
    cfg = default_config()
    state = state_folder(spark, "main_claims_publish")
    result = run.run_quarter(spark, _tables(spark, base_dir), state, cfg)
    outside = run.read_claim_file(spark, run.StatePaths(state)).where(
        ~F.coalesce(d.in_range("exportdate", cfg.quarter_start, cfg.quarter_end), F.lit(False))
    )
    return outside.unionByName(result.main_claims)


def special_claims_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """The special-destination rows a run of the default quarter appends."""
    result = run.run_quarter(spark, _tables(spark, base_dir),
                             state_folder(spark, "special_claims_publish"), default_config())
    return result.special_claims


def backfill_state(spark: SparkSession, base_dir: str) -> run.StatePaths:
    """State left by running 2021Q1 to 2023Q4 in order from empty tables."""
    state = state_folder(spark, "drawback_backfill")
    run.backfill(spark, _tables(spark, base_dir), state, default_config())
    return run.StatePaths(state)


# The jobs below read the state of an earlier run, or else of a backfill of their own.


def drawback_backfill(
    spark: SparkSession, base_dir: str, state: run.StatePaths | None = None
) -> DataFrame:
    return run.read_claim_file(spark, state or backfill_state(spark, base_dir))


def ledger_special_audit(
    spark: SparkSession, base_dir: str, state: run.StatePaths | None = None
) -> DataFrame:
    ledger = run.read_ledger(spark, state or backfill_state(spark, base_dir))
    return d.ledger_special_audit(ledger, default_config())


def claim_extract(
    spark: SparkSession, base_dir: str, state: run.StatePaths | None = None
) -> DataFrame:
    claim_file = run.read_claim_file(spark, state or backfill_state(spark, base_dir))
    return d.claim_extract(claim_file, default_config())


def ambiguous_serials_removed(
    spark: SparkSession, base_dir: str, state: run.StatePaths | None = None
) -> DataFrame:
    ledger = run.read_ledger(spark, state or backfill_state(spark, base_dir))
    return audits.ambiguous_serials_removed(ledger, default_config())


def approx_claimed_serials_by_month(
    spark: SparkSession, base_dir: str, state: run.StatePaths | None = None
) -> DataFrame:
    ledger = run.read_ledger(spark, state or backfill_state(spark, base_dir))
    return audits.approx_claimed_serials_by_month(ledger, default_config())


def claim_file_violations(
    spark: SparkSession, base_dir: str, state: run.StatePaths | None = None
) -> DataFrame:
    return audits.claim_file_violations(run.read_claim_file(spark, state or backfill_state(spark, base_dir)))


def claim_value_by_destination(
    spark: SparkSession, base_dir: str, state: run.StatePaths | None = None
) -> DataFrame:
    return audits.claim_value_by_destination(
        run.read_claim_file(spark, state or backfill_state(spark, base_dir))
    )


def reexported_claimed_serials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims filed from the dispatches known at each run date whose items have left again since."""
    state = state_folder(spark, "reexported_claimed_serials")
    known_by = {"shipment_lines": run.KNOWN_BY["shipment_lines"]}
    claim_file = run.backfill(spark, _tables(spark, base_dir), state, default_config(), known_by=known_by)
    summary = d.serial_summary(_enriched(spark, base_dir, default_config(), claim_file), audits.REEXPORT_COLUMNS)
    return audits.reexported_claimed_serials(claim_file, summary)


def repeatable_backfill_state(spark: SparkSession, base_dir: str) -> run.StatePaths:
    """State left by the same quarters, each run from what was known at its run date."""
    state = state_folder(spark, "repeatable_drawback_backfill")
    run.backfill(spark, _tables(spark, base_dir), state, default_config(), known_by=run.KNOWN_BY)
    return run.StatePaths(state)


def repeatable_drawback_backfill(
    spark: SparkSession, base_dir: str, state: run.StatePaths | None = None
) -> DataFrame:
    """The claim file of twelve quarters, each filed from what was known at its run date."""
    return run.read_claim_file(spark, state or repeatable_backfill_state(spark, base_dir))


def claim_ledger_state_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """What repeating twelve quarterly runs with all later dispatches changes in the ledger.

    Loads 1 to 12 see the dispatches known at each run date, loads 13 to 24 all of them.
    """
    state, tables = state_folder(spark, "claim_ledger_state_history"), _tables(spark, base_dir)
    known_by = {"shipment_lines": run.KNOWN_BY["shipment_lines"]}
    run.backfill(spark, tables, state, default_config(), known_by=known_by, first_load=1, publish=False)
    run.backfill(spark, tables, state, default_config(), first_load=13, publish=False)
    return run.read_ledger_history(spark, run.StatePaths(state))


def returned_export_claims(
    spark: SparkSession, base_dir: str, state: run.StatePaths | None = None
) -> DataFrame:
    """Claims of the repeatable backfill whose shipment came back."""
    claim_file = repeatable_drawback_backfill(spark, base_dir, state)
    return audits.returned_export_claims(
        claim_file, _enriched(spark, base_dir, default_config(), claim_file), read_table(spark, base_dir, "shipments"), _filed_lines(spark, base_dir))


def items_over_quarter_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items dispatched over every range of quarters from 2019 to 2023."""
    root = f"{state_folder(spark, 'items_over_quarter_ranges')}/quarter_items"
    first, last = dt.date(2019, 1, 1), dt.date(2023, 10, 1)
    stored = item_counts.store_quarters(spark, root, read_table(spark, base_dir, "shipment_lines"), first, last)
    return item_counts.items_over_quarter_ranges(stored, first, last)


def claimed_duty_by_quarter(
    spark: SparkSession, base_dir: str, state: run.StatePaths | None = None
) -> DataFrame:
    claim_file = run.read_claim_file(spark, state or backfill_state(spark, base_dir))
    return audits.claimed_duty_by_quarter(claim_file, _filed_lines(spark, base_dir))


def claims_on_later_imports(
    spark: SparkSession, base_dir: str, state: run.StatePaths | None = None
) -> DataFrame:
    claim_file = run.read_claim_file(spark, state or backfill_state(spark, base_dir))
    return audits.claims_on_later_imports(claim_file, _filed_lines(spark, base_dir))


def deferred_claims_catchup(
    spark: SparkSession, base_dir: str, state: run.StatePaths | None = None
) -> DataFrame:
    """File what the quarterly runs held back; changes the state's ledger and claim file."""
    prepared = None
    if state is None:
        state = backfill_state(spark, base_dir)
        prepared = run.read_prepared(spark, state)
    return run.catch_up(spark, _tables(spark, base_dir), state.root, default_config(), prepared=prepared)
