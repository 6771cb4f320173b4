"""Jobs without an SQL form, against plain-Python versions over the same rows."""

import os
from collections import Counter

import pytest

from dutyrisk.functions.labels import CARD_RULES, GATEWAY_OVERRIDES
from dutyrisk.jobs import chargebacks as jobs
from dutyrisk.sources.tables import read_table


def title_words(s):
    out, prev_word = [], False
    for ch in s.lower():
        out.append(ch.upper() if not prev_word else ch)
        prev_word = ch.isalnum()
    return "".join(out)


def canonical(raw):
    if raw is None:
        return None
    t = title_words(raw.split("@", 1)[0])
    if "." in t:
        parts = t.split(".")
        return f"{parts[0]} {parts[1]}"
    return t


def like(value, pattern):
    import re

    rx = "^" + "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in pattern) + "$"
    return re.match(rx, value, re.S) is not None


def card_label(card, position):
    if card is None:
        return "Others"
    for pattern, excluded, *labels in CARD_RULES:
        if like(card, pattern) and card not in excluded:
            return labels[position]
    return "Unknown" if card in ("", "Unknown") else "Others"


def payment_row(gateway_type, token, cctype):
    card = None if cctype is None else title_words(cctype.strip(" "))
    tok = None if token is None else title_words(token.strip(" "))
    overrides = dict(GATEWAY_OVERRIDES)
    gateway = overrides.get(gateway_type) or card_label(card, 0)
    payment = "ApplePay" if "Applepay" in (card, tok) else card_label(card, 1)
    return gateway, payment


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_staff_names(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {r.raw: r.canonical for r in jobs.staff_names(spark, base).collect()}
    raws = {r[0] for r in read_table(spark, base, "shipments").select("verifiedby").collect()}
    raws |= {r[0] for r in read_table(spark, base, "chargebacks").select("entryby").collect()}
    assert got == {r: canonical(r) for r in raws}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_order_payment_classes(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    orders = read_table(spark, base, "sales_orders").collect()
    want = Counter((o.transactionid, *payment_row(o.paymentgatewaytype, o.paymenttokenservice, o.cctype))
                   for o in orders)
    got = Counter(tuple(r) for r in jobs.order_payment_classes(spark, base).collect())
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_transaction_verifiers(spark, scale):
    import datetime as dt

    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    best = {}
    for s in read_table(spark, base, "shipments").collect():
        if s.orderdate is None or s.orderdate < dt.date(2000, 1, 1):
            continue
        name = canonical(s.verifiedby)
        cur = best.get(s.transactionid, None)
        if s.transactionid not in best:
            best[s.transactionid] = name
        elif name is not None and (cur is None or name.encode() > cur.encode()):
            best[s.transactionid] = name
    got = {r.transactionid: r.verifiedby for r in jobs.transaction_verifiers(spark, base).collect()}
    assert got == best
