"""The quarterly drawback run and its stored state.

State lives under one folder that every executor can reach:

* ``eligible_exports`` and ``claim_candidates``: rebuilt on every run;
* ``claim_ledger``: every candidate ever loaded, a slice per pull date;
* ``claim_file``: what was filed, two slices per export quarter: its main claims
  and those of special destinations;
* ``ledger_history``: what each numbered load changed in the ledger.

A run replaces the run date's ledger slice and the quarter's claim-file slices,
main claims first. A slice becomes current only when
it is complete, so a run stopped at any point leaves the old one, can simply be
started again and reaches the same state.
Only one run may write a state folder at a time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyrisk.config import DrawbackConfig, quarter_bounds
from dutyrisk.plans import drawback as d
from dutyrisk.sources.schemas import CLAIM, ELIGIBLE
from dutyrisk.sources.sinks import SlicedTable, replace_table


@dataclass(frozen=True)
class StatePaths:
    root: str

    @property
    def eligible(self) -> str:
        return f"{self.root}/eligible_exports"

    @property
    def candidates(self) -> str:
        return f"{self.root}/claim_candidates"

    @property
    def ledger(self) -> str:
        return f"{self.root}/claim_ledger"

    @property
    def claim_file(self) -> str:
        return f"{self.root}/claim_file"

    @property
    def audit(self) -> str:
        return f"{self.root}/ledger_special_audit"

    @property
    def catch_up(self) -> str:
        return f"{self.root}/catch_up_claims"

    @property
    def history(self) -> str:
        return f"{self.root}/ledger_history"

    @property
    def ranked(self) -> str:
        return f"{self.root}/ranked_import_lines"

    @property
    def substitutions(self) -> str:
        return f"{self.root}/substitution_map"


def read_ledger(spark: SparkSession, paths: StatePaths) -> DataFrame:
    return SlicedTable(spark, paths.ledger, CLAIM).read()


def read_claim_file(spark: SparkSession, paths: StatePaths) -> DataFrame:
    return SlicedTable(spark, paths.claim_file, CLAIM).read()


def read_ledger_history(spark: SparkSession, paths: StatePaths) -> DataFrame:
    return SlicedTable(spark, paths.history, d.LEDGER_CHANGES).read()


def special_slice(quarter: str) -> str:
    """The claim-file slice of a quarter's special destinations."""
    return f"{quarter}-special"


@dataclass
class Prepared:
    """Quarter-independent inputs of a run, already materialised."""

    eligible: DataFrame
    imports: d.Imports
    candidates: DataFrame | None = None  # of several runs, told apart by their pull date


def store_imports(spark: SparkSession, tables: dict[str, DataFrame], paths: StatePaths) -> d.Imports:
    """Rebuild the stored customs lookups."""
    imports = d.build_imports(tables["import_lines"], tables["filed_imports"])
    replace_table(imports.ranked, paths.ranked)
    ranked = spark.read.schema(imports.ranked.schema).parquet(paths.ranked)
    substitutions = d.build_substitutions(ranked)
    replace_table(substitutions, paths.substitutions)
    return d.Imports(ranked=ranked, substitutions=spark.read.schema(substitutions.schema).parquet(paths.substitutions))


def store_imports_as_of_runs(spark: SparkSession, tables: dict[str, DataFrame], paths: StatePaths) -> d.Imports:
    """Rebuild the stored customs lookups of several runs (see ``build_imports_as_of_runs``)."""
    imports = d.build_imports_as_of_runs(tables["import_lines"], tables["filed_imports"])
    stored = []
    for table, path in ((imports.ranked, paths.ranked), (imports.substitutions, paths.substitutions)):
        replace_table(table, f"{path}_of_runs")
        stored.append(spark.read.schema(table.schema).parquet(f"{path}_of_runs"))
    return d.Imports(*stored)


def store_eligible(spark: SparkSession, tables: dict[str, DataFrame], paths: StatePaths, cfg: DrawbackConfig,
                   as_of_run: Collection[str] = ()) -> DataFrame:
    """Rebuild the eligible-exports table (see ``build_eligible``)."""
    replace_table(d.build_eligible(tables, cfg, as_of_run).select(*ELIGIBLE.fieldNames()), paths.eligible)
    return spark.read.schema(ELIGIBLE).parquet(paths.eligible)


def prepare(spark: SparkSession, tables: dict[str, DataFrame], paths: StatePaths,
            cfg: DrawbackConfig, imports: d.Imports | None = None) -> Prepared:
    """Rebuild the eligible-exports table and, unless given, the customs lookups of a run."""
    eligible = store_eligible(spark, tables, paths, cfg)
    return Prepared(eligible=eligible, imports=imports or store_imports(spark, tables, paths))


def read_prepared(spark: SparkSession, paths: StatePaths) -> Prepared:
    """What the last run built, for a further step on the same inputs."""
    imports = d.Imports(ranked=spark.read.parquet(paths.ranked), substitutions=spark.read.parquet(paths.substitutions))
    return Prepared(eligible=spark.read.schema(ELIGIBLE).parquet(paths.eligible), imports=imports)


@dataclass
class RunResult:
    claims: DataFrame  # the quarter's claim-file rows after the run
    audit: DataFrame  # special-destination ledger audit by export quarter
    ledger: DataFrame  # the whole ledger after the run
    main_claims: DataFrame  # rows the main publish wrote
    special_claims: DataFrame  # rows the special publish appended


def store_candidates(spark: SparkSession, paths: StatePaths, prepared: Prepared, cfg: DrawbackConfig,
                     pull_date: Column | None = None) -> DataFrame:
    """Rebuild the claim-candidates table (see ``build_candidates``)."""
    replace_table(d.build_candidates(prepared.eligible, prepared.imports, cfg, pull_date), paths.candidates)
    return spark.read.schema(CLAIM).parquet(paths.candidates)


def reload_ledger(spark: SparkSession, paths: StatePaths, prepared: Prepared, cfg: DrawbackConfig, load: int | None = None) -> DataFrame:
    """Match the quarter's exports and make them the run date's ledger slice; returns the whole ledger.

    ``load`` is the number under which ``ledger_history`` records what the
    reload added to the ledger and removed from it; without one it records nothing.
    """
    ledger = SlicedTable(spark, paths.ledger, CLAIM)
    candidates = prepared.candidates or store_candidates(spark, paths, prepared, cfg)
    before = ledger.read(str(cfg.run_date))
    after = ledger.replace(str(cfg.run_date), d.ledger_slice(ledger.read(), candidates, cfg))
    if load is not None:
        SlicedTable(spark, paths.history, d.LEDGER_CHANGES).replace(str(load), d.ledger_changes(before, after, load, cfg))
    return ledger.read()


def run_quarter(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    state_dir: str,
    cfg: DrawbackConfig,
    prepared: Prepared | None = None,
    load: int | None = None,
) -> RunResult:
    """One quarterly run: candidates, ledger reload, main and special claims.

    ``prepared`` lets several runs over the same inputs share one build of
    the eligible exports and customs lookups (see ``backfill``); ``load`` is
    that of ``reload_ledger``.
    """
    cfg = cfg.resolved()
    cfg.check_quarter()
    paths = StatePaths(state_dir.rstrip("/"))
    ledger = reload_ledger(spark, paths, prepared or prepare(spark, tables, paths, cfg), cfg, load)
    replace_table(d.ledger_special_audit(ledger, cfg), paths.audit)

    claim_file, quarter = SlicedTable(spark, paths.claim_file, CLAIM), str(cfg.quarter_start)
    names = [quarter, special_slice(quarter)]
    claim_file.replace_each(names, d.main_claims(claim_file.read(), ledger, cfg), F.lit(quarter))
    main = claim_file.read(quarter)
    special = claim_file.replace(special_slice(quarter), d.special_claims(claim_file.read(), ledger, cfg))
    return RunResult(
        claims=claim_file.read(*names), audit=spark.read.parquet(paths.audit), ledger=ledger,
        main_claims=main, special_claims=special,
    )


def quarters(first: dt.date, last: dt.date) -> list[tuple[dt.date, dt.date]]:
    """Calendar quarters from the one holding ``first`` to the one holding ``last``."""
    out = []
    start, end = quarter_bounds(first)
    while start <= last:
        out.append((start, end))
        start, end = quarter_bounds(end)
    return out


def catch_up(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    state_dir: str,
    cfg: DrawbackConfig,
    first_quarter: dt.date = dt.date(2021, 1, 1),
    last_quarter: dt.date = dt.date(2023, 10, 1),
    destinations: tuple[str, ...] | None = None,
    prepared: Prepared | None = None,
) -> DataFrame:
    """File the claims held back for deferred destinations, for a range of quarters at once.

    The run date's ledger slice becomes the whole range's candidates for
    ``destinations`` (those the quarterly runs defer, unless given). Items
    pulled once and not filed yet are appended to the claim file, each to its
    export quarter. Returns the appended rows;
    a rerun appends none, and one after a stop appends what is missing.
    """
    cfg = cfg.resolved()
    paths = StatePaths(state_dir.rstrip("/"))
    prep = prepared or prepare(spark, tables, paths, cfg)
    destinations = cfg.deferred if destinations is None else destinations
    span = replace(
        cfg, quarter_start=quarter_bounds(first_quarter)[0], quarter_end=quarter_bounds(last_quarter)[1],
        deferred=(), special=destinations)
    ledger_table, claim_file = SlicedTable(spark, paths.ledger, CLAIM), SlicedTable(spark, paths.claim_file, CLAIM)

    candidates = d.build_candidates(prep.eligible, prep.imports, span).where(F.col("destination").isin(*destinations))
    ledger_table.replace(str(cfg.run_date), d.ledger_slice(ledger_table.read(), candidates, span))

    replace_table(d.special_claims(claim_file.read(), ledger_table.read(), span), paths.catch_up)
    claims = spark.read.schema(CLAIM).parquet(paths.catch_up)
    names = [special_slice(str(start)) for start, _ in quarters(span.quarter_start, last_quarter)]
    own_slice = F.concat(d.quarter_start_of("exportdate").cast("string"), F.lit(special_slice("")))
    claim_file.replace_each(names, claim_file.read(*names).unionByName(claims), own_slice)
    return claims


#: The date by which a row of each table was known.
KNOWN_BY = {"shipment_lines": "rdate", "inventory_items": "receivedate", "import_lines": "import_date"}


def backfill(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    state_dir: str,
    cfg: DrawbackConfig,
    first_quarter: dt.date = dt.date(2021, 1, 1),
    last_quarter: dt.date = dt.date(2023, 10, 1),
    known_by: dict[str, str] | None = None,
    first_load: int | None = None,
    publish: bool = True,
) -> DataFrame:
    """Run every quarter in order, each on the first day after it; returns the claim file.

    ``known_by`` names a date column for some of the tables: a run then sees
    only their rows dated before its run date, as they stood on that day, so
    repeating it later gives the same claims. The eligible exports and claim candidates
    of all runs are built in one pass, also with the tables and columns of ``KNOWN_BY`` cut.
    Other cuts cost a pass per run. ``first_load`` numbers the loads in ``ledger_history``. Without
    ``publish`` the runs reload the ledger alone, which never depends on the claim file.
    """
    paths = StatePaths(state_dir.rstrip("/"))
    known_by = known_by or {}
    cut = {name: table.where(F.col(known_by[name]) < F.lit(quarter_bounds(last_quarter)[1])) if name in known_by else table
           for name, table in tables.items()}
    one_pass = known_by.items() <= KNOWN_BY.items()
    imports = None
    if one_pass and "import_lines" in known_by:
        imports = store_imports_as_of_runs(spark, cut, paths)
    elif not {"import_lines", "filed_imports"} & set(known_by):
        imports = store_imports(spark, tables, paths)
    if one_pass:
        eligible = store_eligible(spark, cut, paths, cfg, set(known_by))
        span = replace(cfg, quarter_start=quarter_bounds(first_quarter)[0], quarter_end=quarter_bounds(last_quarter)[1])
        candidates = store_candidates(spark, paths, Prepared(eligible, imports), span, d.run_date_of("exportdate"))
    for n, (start, end) in enumerate(quarters(first_quarter, last_quarter)):
        run_cfg = replace(cfg, quarter_start=start, quarter_end=end, run_date=end)
        known = {name: table.where(F.col(known_by[name]) < F.lit(end)) if name in known_by else table
                 for name, table in tables.items()}
        if one_pass:
            of_run = Prepared(eligible, imports, candidates)
        else:
            of_run = prepare(spark, known, paths, run_cfg, imports)
        load = None if first_load is None else first_load + n
        if publish:
            run_quarter(spark, known, paths.root, run_cfg, of_run, load)
        else:
            reload_ledger(spark, paths, of_run, run_cfg, load)
    return read_claim_file(spark, paths)
