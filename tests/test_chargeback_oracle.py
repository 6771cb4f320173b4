"""Order and chargeback jobs against their reference SQL."""

import os

import pytest

from dutyrisk.jobs import chargebacks as jobs
from dutyrisk.plans import sql
from tests.oracle import assert_same, duck

CHECKED = [
    "billing_shipping_match",
    "order_regions",
    "cleaned_chargeback_dates",
    "reason_labels",
    "latest_chargebacks",
    "hidden_future_chargebacks",
    "invoice_spelling_collisions",
    "shipment_rollup",
]


@pytest.mark.parametrize("name", CHECKED)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    df = getattr(jobs, name)(spark, base)
    assert_same(df, duck(base), sql.load(name))
