"""Labels and classifications of orders and chargebacks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from dutyrisk.functions.text import title_words

# Standardised descriptions of the 29 known chargeback reason codes.
REASON_LABELS: tuple[tuple[str, str], ...] = (
    ("R_R01", "RFI"),
    ("R_C01", "Credit Not Processed"),
    ("R_C02", "Refund Not Received"),
    ("R_C03", "Cancelled Merchandise"),
    ("R_C04", "Merchandise/item Not Received"),
    ("R_C05", "Not As Described or Defective"),
    ("R_C06", "Goods/services returned or refused"),
    ("R_C07", "Refused/services/merchandise Credit Due"),
    ("R_C08", "Goods/services not received or only partially received"),
    ("R_C09", "Paid Another Way"),
    ("R_C10", "Authorization Non-Compliance"),
    ("R_C11", "Incorrect Translation Code/Amount"),
    ("R_C12", "Cardholder Request Due to Dispute"),
    ("R_C13", "Cardholder Dispute"),
    ("R_C14", "Account Number Not On File"),
    ("R_C15", "Authorization Related Chargeback"),
    ("R_C16", "Duplicate Charge"),
    ("R_C17", "Overcharge"),
    ("R_C18", "Blank"),
    ("R_C19", "Blank"),
    ("R_F00", "Full Recourse-Fraud"),
    ("R_F01", "Fraud"),
    ("R_F02", "Unauthorized Transaction"),
    ("R_F03", "No Cardholder Authorization"),
    ("R_F04", "Fraud - Cardholder did not authorise or participate in transaction"),
    ("R_F05", "Code not allowable for dispute"),
    ("R_F06", "Fraud - Card not Present"),
    ("R_F07", "Fraud - Card Absent"),
    ("R_F08", "Fraud - Cardholder Does Not Recognize Fraud 4863"),
)

# Ordered card-type rules, tested top to bottom on the title-cased card type:
# (LIKE pattern, exact values excluded, gateway label, payment label).
CARD_RULES: tuple[tuple[str, tuple[str, ...], str, str], ...] = (
    ("M%", (), "Authorize", "Master Card"),
    ("V%", (), "Authorize", "Visa"),
    ("%Am%", ("Amazon", "Amzn"), "Authorize", "Amex"),
    ("Dis%", (), "Discover", "Discover"),
    ("Pay%", (), "PayPal", "PayPal"),
    ("%Alipay%", (), "Alipay", "Alipay"),
    ("Afterpay%", (), "Afterpay", "Afterpay"),
    ("Klarna%", (), "Klarna", "Klarna"),
)
# Card types that mean the card is unknown, and the label for anything else.
UNKNOWN_CARDS: tuple[str, ...] = ("", "Unknown")
UNKNOWN_LABEL = "Unknown"
OTHER_LABEL = "Others"
# Gateway types that name the gateway outright.
GATEWAY_OVERRIDES: tuple[tuple[str, str], ...] = (
    ("GIP", "REACH"),
    ("FACEBOOK", "Facebook"),
    ("CITCON", "Citcon"),
)
# Title-cased token service or card type that marks a wallet payment.
WALLET_CARD = "Applepay"
WALLET_LABEL = "ApplePay"

# Reason codes matching this ILIKE pattern are fraud reasons.
FRAUD_REASON_PATTERN = "R_F%"


def card_class(cctype: Column) -> Column:
    """The title-cased card type the card rules test."""
    return title_words(F.trim(cctype))


def _card_rules(card: Column, position: int) -> Column:
    out = None
    for pattern, excluded, *labels in CARD_RULES:
        test = card.like(pattern)
        if excluded:
            test = test & ~card.isin(*excluded)
        out = F.when(test, labels[position]) if out is None else out.when(test, labels[position])
    return out.when(card.isin(*UNKNOWN_CARDS), UNKNOWN_LABEL).otherwise(OTHER_LABEL)


def classify_gateway(gateway_type: Column, cctype: Column) -> Column:
    """Payment gateway: overrides on gateway type, then the card rules."""
    out = None
    for code, label in GATEWAY_OVERRIDES:
        test = gateway_type == code
        out = F.when(test, label) if out is None else out.when(test, label)
    return out.otherwise(_card_rules(card_class(cctype), 0))


def classify_payment(token_service: Column, cctype: Column) -> Column:
    """Payment brand: the wallet override, then the card rules."""
    card = card_class(cctype)
    wallet = (card_class(token_service) == WALLET_CARD) | (card == WALLET_CARD)
    return F.when(wallet, WALLET_LABEL).otherwise(_card_rules(card, 1))


def classify_region(country: Column, spellings: Sequence[str]) -> Column:
    """``US`` for a domestic spelling (lower-cased, not trimmed), else ``INTL``."""
    return F.when(F.lower(country).isin(*spellings), "US").otherwise("INTL")


def score_bucket(pfraud: Column, buckets: int = 20) -> Column:
    """Round a probability up to a multiple of 1/buckets; 0 stays 0."""
    return (F.ceil(pfraud * F.lit(buckets)) / F.lit(buckets)).cast("decimal(18,2)")


def address_match(billing: Column, shipping: Column) -> Column:
    """``Yes`` when both streets agree after trimming and lower-casing; NULL gives ``No``."""
    return F.when(F.lower(F.trim(billing)) == F.lower(F.trim(shipping)), "Yes").otherwise("No")


def clean_placeholder_date(col: Column, floor: dt.date) -> Column:
    """Keep a date after ``floor``; placeholder dates become NULL."""
    return F.when(col > F.lit(floor), col)


SETTLE_FLOOR = dt.date(1970, 1, 1)
CHARGEBACK_FLOOR = dt.date(1971, 1, 1)


def reason_label(code: Column) -> Column:
    """``code - description`` for a known reason code (case-sensitive), else NULL."""
    mapping = F.create_map(*[F.lit(x) for kv in REASON_LABELS for x in kv])
    return F.concat(code, F.lit(" - "), F.try_element_at(mapping, code))


def is_fraud_reason(code: Column) -> Column:
    return F.coalesce(code.ilike(FRAUD_REASON_PATTERN), F.lit(False))


def chargeback_coverage(flag: Column, approved: Column, code: Column) -> Column:
    """Covered when already flagged ``Yes``, or approved with a fraud reason."""
    return (
        F.when(flag == "Yes", "Yes")
        .when(approved & is_fraud_reason(code), "Yes")
        .otherwise("No")
    )


def yes_no(flag: Column, yes: str, no: str) -> Column:
    return F.when(F.coalesce(flag, F.lit(False)), yes).otherwise(no)
