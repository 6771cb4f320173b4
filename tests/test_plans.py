"""Physical-plan checks: no Python evaluation, no Cartesian product, pushed filters."""

import io
import re
from contextlib import redirect_stdout

import pytest

from dutyrisk.jobs import chargebacks as cb
from dutyrisk.jobs import drawback as dd


def plan_text(df):
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [
    dd.serial_history, dd.enriched_dispatches, dd.inventory_provenance, dd.ranked_import_lines,
    dd.substitution_map, dd.dispatch_quality_report, cb.latest_chargebacks, cb.shipment_rollup,
    cb.transaction_verifiers, cb.order_payment_classes,
])
def test_native_plan(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


@pytest.mark.parametrize("job, lookups", [(dd.enriched_dispatches, 2), (dd.inventory_provenance, 0), (dd.substitution_map, 3), (dd.ranked_import_lines, 3)])
def test_only_lookups_are_broadcast(spark, sf0001, job, lookups):
    """Sites, countries and filed tariff codes stay small; all other tables grow, however small their files are."""
    assert len(re.findall(r"^\(\d+\) BroadcastHashJoin", plan_text(job(spark, sf0001)), re.MULTILINE)) == lookups


def test_dispatch_filter_reaches_the_scan(spark, sf0001):
    text = plan_text(dd.enriched_dispatches(spark, sf0001))
    assert "PushedFilters: [IsNotNull(rdate), GreaterThanOrEqual(rdate" in text


def test_serial_history_has_no_window_on_the_serial_alone(spark, sf0001):
    text = plan_text(dd.serial_history(spark, sf0001))
    numbered = [line for line in text.splitlines() if line.startswith("Arguments: [row_number()")]
    assert numbered
    for line in numbered:
        spec = line.split("windowspecdefinition(", 1)[1]
        assert spec.startswith("serialnumber_join#") and "_bucket#" in spec.split(",")[1]
