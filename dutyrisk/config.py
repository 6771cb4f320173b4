"""Run parameters.

Both workloads used to be edited by hand before each run; here every such
literal is a field with a default, and a run resolves its date exactly once.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace
from zoneinfo import ZoneInfo

# Default zone in which "today" is read for a run.
RUN_ZONE = "America/Los_Angeles"


def local_run_date(zone: str = RUN_ZONE, now: dt.datetime | None = None) -> dt.date:
    """Today's date in ``zone``; ``now`` (aware or UTC-naive) can be injected."""
    if now is None:
        now = dt.datetime.now(dt.timezone.utc)
    elif now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    return now.astimezone(ZoneInfo(zone)).date()


def quarter_bounds(day: dt.date) -> tuple[dt.date, dt.date]:
    """Half-open calendar quarter [start, end) containing ``day``."""
    start = dt.date(day.year, 3 * ((day.month - 1) // 3) + 1, 1)
    end = dt.date(start.year + (start.month + 3 > 12), (start.month + 2) % 12 + 1, 1)
    return start, end


@dataclass(frozen=True)
class DrawbackConfig:
    """Parameters of one quarterly duty-drawback run."""

    run_date: dt.date | None = None  # None: today in ``zone``, read once
    zone: str = RUN_ZONE
    quarter_start: dt.date = dt.date(2023, 10, 1)
    quarter_end: dt.date = dt.date(2024, 1, 1)
    eligible_start: dt.date = dt.date(2021, 1, 1)
    eligible_end: dt.date = dt.date(2024, 1, 1)
    history_start: dt.date = dt.date(2000, 1, 1)
    receipt_start: dt.date = dt.date(2014, 5, 1)
    export_lag_days: int = 1
    receipt_to_export_days: int = 365
    # Destinations loaded into the ledger only by the special-destination step.
    deferred: tuple[str, ...] = ("CA", "CL", "MX")
    # Destinations claimed from any pull date.
    special: tuple[str, ...] = ("CA", "CL", "MX", "PR")
    # Start of the catch-up range of the alternative claim period.
    catchup_start: dt.date = dt.date(2020, 1, 1)

    def resolved(self, now: dt.datetime | None = None) -> "DrawbackConfig":
        """A copy whose run date is fixed, so every step sees the same day."""
        if self.run_date is not None:
            return self
        return replace(self, run_date=local_run_date(self.zone, now))

    def check_quarter(self) -> None:
        qs, qe = quarter_bounds(self.quarter_start)
        if (qs, qe) != (self.quarter_start, self.quarter_end):
            raise ValueError(
                f"claim quarter must be a calendar quarter, got "
                f"[{self.quarter_start}, {self.quarter_end})"
            )


@dataclass(frozen=True)
class CalibrationConfig:
    """Parameters of the acceptance, calibration and chargeback reports."""

    run_date: dt.date | None = None
    zone: str = RUN_ZONE
    order_start: dt.date = dt.date(2019, 1, 1)
    cost_start: dt.date = dt.date(2017, 7, 1)
    chargeback_start: dt.date = dt.date(2017, 1, 1)
    history_start: dt.date = dt.date(2000, 1, 1)
    # Report whose acceptance targets the reports use.
    target_report: str = "CB"
    # Object-change field names that count as a shipping-address edit.
    address_fields: tuple[str, ...] = (
        "shipping.street",
        "shipping.name",
        "shipping.street2",
        "shipping.city",
        "shipping.state",
        "shipping.zipCode",
    )
    # Cancel categories that count as a fraud cancellation.
    fraud_cancel_categories: tuple[str, ...] = (
        "Cancelled by Customers after Held",
        "Cancelled Auto after Held",
        "Cancelled Fraud",
    )
    # Lower-cased spellings of the home country.
    domestic_spellings: tuple[str, ...] = (
        "us",
        "united states",
        "usa",
        "u.s.a.",
        "u.s.a",
        "u.s.",
    )
    # Action on an invoice that records the fraud guarantor's approval.
    approval_action: str = "Guarantor Approved"
    # Staff-name aliases: title-cased login text -> canonical name, and
    # title-cased trimmed login text -> canonical name. Empty by default.
    staff_aliases: tuple[tuple[str, str], ...] = field(default_factory=tuple)
    staff_trimmed_aliases: tuple[tuple[str, str], ...] = field(default_factory=tuple)

    def resolved(self, now: dt.datetime | None = None) -> "CalibrationConfig":
        if self.run_date is not None:
            return self
        return replace(self, run_date=local_run_date(self.zone, now))
