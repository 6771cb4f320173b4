"""Ledger and claim-file rules, and the laws of the stored quarterly run."""

import datetime as dt
import os
import tempfile
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from dutyrisk.config import DrawbackConfig, quarter_bounds
from dutyrisk.jobs import drawback as jobs
from dutyrisk.plans import drawback as d
from dutyrisk.plans import drawback_run as run
from dutyrisk.sources.schemas import CLAIM, ELIGIBLE
from dutyrisk.sources.tables import DRAWBACK_INPUTS, read_tables

R = dt.date(2024, 5, 1)
CFG = DrawbackConfig(run_date=R)


def claim_row(serial, destination="GB", pull=R, export=dt.date(2023, 11, 1), price="10.00",
              tracking="TN1", hs="H1"):
    values = {c: None for c in CLAIM.fieldNames()}
    values.update(pull_date=pull, exportdate=export, serialnumber=serial, destination=destination,
                  exportprice=None if price is None else Decimal(price), trackingnumber=tracking,
                  hs_code=hs, qty=1, substituted=0)
    return tuple(values[c] for c in CLAIM.fieldNames())


def frame(spark, rows):
    return spark.createDataFrame(rows, CLAIM)


def serials(df):
    return sorted(r.serialnumber for r in df.select("serialnumber").collect())


def test_ledger_slice_keeps_only_non_deferred(spark):
    cands = frame(spark, [claim_row("s1", "PR"), claim_row("s2", "CA"), claim_row("s3", None)])
    got = d.ledger_slice(frame(spark, []), cands, CFG)
    assert serials(got) == ["s1"]


def test_ledger_slice_skips_serials_claimed_before_the_quarter(spark):
    ledger = frame(spark, [claim_row("s1", pull=dt.date(2023, 9, 1), export=dt.date(2023, 8, 1)),
                           claim_row("s2", pull=R, export=dt.date(2023, 8, 1))])
    cands = frame(spark, [claim_row("s1"), claim_row("s2"), claim_row("s3")])
    # s2's earlier row is in the slice being replaced, so it does not block s2.
    assert serials(d.ledger_slice(ledger, cands, CFG)) == ["s2", "s3"]


def test_ledger_load_is_idempotent_and_empty_candidates_clear_the_slice(spark):
    ledger = frame(spark, [claim_row("s9", pull=dt.date(2024, 2, 1)), claim_row("s8", pull=R)])
    cands = frame(spark, [claim_row("s1"), claim_row("s2")])
    once = d.claim_ledger_load(ledger, cands, CFG)
    twice = d.claim_ledger_load(once, cands, CFG)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    cleared = d.claim_ledger_load(ledger, frame(spark, []), CFG)
    assert serials(cleared) == ["s9"]


def test_main_claims_drop_every_row_of_a_repeated_serial(spark):
    ledger = frame(spark, [claim_row("s1", price="0.00", hs="H1"), claim_row("s1", hs="H2"),
                           claim_row("s2", tracking=""), claim_row("s3", price=None),
                           claim_row("s4"), claim_row("s5", tracking="TN ")])
    got = d.main_claims(frame(spark, []), ledger, CFG)
    assert serials(got) == ["s4", "s5"]


def test_main_claims_skip_serials_filed_for_an_earlier_quarter(spark):
    filed = frame(spark, [claim_row("s4", export=dt.date(2023, 5, 1))])
    ledger = frame(spark, [claim_row("s4"), claim_row("s6")])
    assert serials(d.main_claims(filed, ledger, CFG)) == ["s6"]


def test_special_claims_from_any_pull_but_not_twice(spark):
    ledger = frame(spark, [
        claim_row("c1", "CA", pull=dt.date(2024, 3, 1)),
        claim_row("c2", "CA", pull=dt.date(2024, 3, 1)),
        claim_row("c2", "CA", pull=dt.date(2024, 4, 1)),
        claim_row("p1", "PR"),
    ])
    filed = frame(spark, [claim_row("p1", "PR")])
    assert serials(d.special_claims(filed, ledger, CFG)) == ["c1"]


def test_claim_extract_order(spark):
    rows = [claim_row("s2", export=dt.date(2023, 10, 2)), claim_row("s1", export=dt.date(2023, 10, 2)),
            claim_row("s0", export=dt.date(2023, 10, 1)), claim_row("s5", export=dt.date(2023, 9, 1))]
    df = frame(spark, rows).withColumn("invoice", F.lit("i"))
    assert [r.serialnumber for r in d.claim_extract(df, CFG).collect()] == ["s0", "s1", "s2"]


def _state_rows(spark, paths):
    return run.read_ledger(spark, paths), run.read_claim_file(spark, paths)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_quarterly_run_is_idempotent(spark, sf0001):
    tables = read_tables(spark, sf0001, DRAWBACK_INPUTS)
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = run.StatePaths(state)
    first = run.run_quarter(spark, tables, state, CFG)
    # Results are scans of the stored tables, so read them before the next run rewrites them.
    claims = first.claims.collect()
    ledger1, file1 = _state_rows(spark, paths)
    snap_l = ledger1.collect()
    snap_f = file1.collect()
    run.run_quarter(spark, tables, state, CFG)
    ledger2, file2 = _state_rows(spark, paths)
    assert Counter(map(tuple, snap_l)) == Counter(map(tuple, ledger2.collect()))
    assert Counter(map(tuple, snap_f)) == Counter(map(tuple, file2.collect()))
    assert len({r.serialnumber for r in claims}) == len(claims)


def test_backfill_laws(spark, sf0001):
    tables = read_tables(spark, sf0001, DRAWBACK_INPUTS)
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    result = run.backfill(spark, tables, state, DrawbackConfig(), last_quarter=dt.date(2022, 4, 1))
    rows = result.collect()
    assert rows, "the backfill claims something"
    assert len({r.serialnumber for r in rows}) == len(rows)
    for r in rows:
        _, end = quarter_bounds(r.exportdate)
        assert r.pull_date == end
    assert not os.path.exists(os.path.join(state, "_staging")) or not os.listdir(
        os.path.join(state, "_staging"))


def test_catch_up_files_deferred_claims_once(spark, sf0001):
    tables = read_tables(spark, sf0001, DRAWBACK_INPUTS)
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = run.StatePaths(state)
    prepared = run.prepare(spark, tables, paths, CFG)
    last = DrawbackConfig(run_date=dt.date(2024, 1, 1))
    run.run_quarter(spark, tables, state, last, prepared)
    before = run.read_claim_file(spark, paths).collect()
    assert not {r.destination for r in before} & set(CFG.deferred)

    added = run.catch_up(spark, tables, state, CFG, prepared=prepared).collect()
    ledger, filed = (df.collect() for df in _state_rows(spark, paths))
    assert added and {r.destination for r in added} <= set(CFG.deferred)
    assert len({quarter_bounds(r.exportdate) for r in added}) > 1
    assert Counter(filed) == Counter(before) + Counter(added)
    assert len({r.serialnumber for r in filed}) == len(filed)

    assert run.catch_up(spark, tables, state, CFG, prepared=prepared).count() == 0
    ledger2, filed2 = (df.collect() for df in _state_rows(spark, paths))
    assert Counter(ledger) == Counter(ledger2) and Counter(filed) == Counter(filed2)


NOV, Q4, Q3 = dt.date(2023, 11, 1), dt.date(2023, 10, 1), dt.date(2023, 7, 1)


def exports(spark, *rows):
    """Eligible exports given by their set columns; the others are null."""
    values = [{"isportfolio": 1, "exportdate": NOV} | r for r in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in ELIGIBLE.fieldNames()) for r in values], ELIGIBLE)


def results(df):
    return Counter(map(tuple, df.collect()))


def test_runs_as_of_their_date_can_be_repeated(spark, sf0001):
    """Rows that arrive later change nothing, and the ledger's history says so."""
    tables = read_tables(spark, sf0001, DRAWBACK_INPUTS)
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths, span = run.StatePaths(state), dict(first_quarter=dt.date(2022, 10, 1), last_quarter=dt.date(2023, 1, 1))
    early = {n: t.where(F.col(run.KNOWN_BY[n]) < "2023-04-01") if n in run.KNOWN_BY else t for n, t in tables.items()}
    filed = Counter(run.backfill(spark, early, state, CFG, known_by=run.KNOWN_BY, first_load=1, **span).collect())
    ledger = Counter(run.read_ledger(spark, paths).collect())
    assert filed and Counter(run.backfill(spark, tables, state, CFG, known_by=run.KNOWN_BY, first_load=3, **span).collect()) == filed
    assert Counter(run.read_ledger(spark, paths).collect()) == ledger
    history = run.read_ledger_history(spark, paths).collect()
    assert {r.load for r in history} == {1, 2, 3, 4}
    assert all(r.rows_removed == 0 and (r.rows_added > 0) == (r.load < 3) == (r.rows_kept == 0) for r in history)
    assert sum(r.rows_added for r in history) == sum(ledger.values())


def test_ledger_changes_compare_bags(spark):
    before = frame(spark, [claim_row("s1"), claim_row("s1"), claim_row("s2"), claim_row("s3", hs=None), claim_row("s4", export=Q3)])
    after = frame(spark, [claim_row("s1"), claim_row("s3", hs=None), claim_row("s3", hs=None), claim_row("s5")])
    assert results(d.ledger_changes(before, after, 7, CFG)) == Counter([(7, R, Q4, 2, 2, 2), (7, R, Q3, 0, 1, 0)])


def test_one_pass_serves_all_runs_as_of_their_dates(spark, sf0001, monkeypatch):
    """Each quarter's exports are those of the rows its run knew, without a pass over the dispatches per run."""
    tables = read_tables(spark, sf0001, DRAWBACK_INPUTS)
    once = d.build_eligible(tables, CFG, {"shipment_lines", "inventory_items"}).select(*ELIGIBLE.fieldNames()).collect()
    for start in (dt.date(2021, 4, 1), dt.date(2022, 10, 1), dt.date(2023, 7, 1)):
        _, end = quarter_bounds(start)
        known = {n: t.where(F.col(run.KNOWN_BY[n]) < F.lit(end)) if n in ("shipment_lines", "inventory_items") else t for n, t in tables.items()}
        plain = d.build_eligible(known, CFG).where(d.in_range("exportdate", start, end)).select(*ELIGIBLE.fieldNames())
        assert results(plain) == Counter(tuple(r) for r in once if start <= r.exportdate < end) != Counter()

    passes, build = [], d.build_eligible
    monkeypatch.setattr(d, "build_eligible", lambda *args: passes.append(1) or build(*args))
    span = dict(first_quarter=dt.date(2023, 1, 1), last_quarter=dt.date(2023, 4, 1))
    run.backfill(spark, tables, tempfile.mkdtemp(prefix="run-", dir="/tmp"), CFG, known_by=run.KNOWN_BY, publish=False, **span)
    assert len(passes) == 1


def test_catch_up_takes_what_its_backfill_built(spark, monkeypatch):
    given = {}
    monkeypatch.setattr(jobs, "_tables", lambda *_: {})
    monkeypatch.setattr(jobs, "backfill_state", lambda *_: run.StatePaths("made-up"))
    monkeypatch.setattr(run, "read_prepared", lambda _, paths: paths.eligible)
    monkeypatch.setattr(run, "catch_up", lambda *_, **more: given.update(more))
    jobs.deferred_claims_catchup(spark, "made-up")
    assert given == {"prepared": "made-up/eligible_exports"}
