"""Run parameters and output labels shared by every job."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, replace

# Channel labels for the submission source code `src`: 0, 1, 2, anything else.
PC = "PC"
OPEN_PLATFORM = "OPEN_PLATFORM"
MERCHANT_APP = "MERCHANT_APP"
OTHER = "OTHER"
CHANNEL_BY_SRC = {0: PC, 1: OPEN_PLATFORM, 2: MERCHANT_APP}

# Merchant segments and the subtotal label of cube and rollup reports.
NEW = "NEW"
OLD = "OLD"
TOTAL = "TOTAL"

# Review status codes.
PENDING = 1
APPROVED = 2
REJECTED = 3


@dataclass(frozen=True)
class RunParams:
    """Parameters of one analysis run.

    start_day / end_day bound the log by landing day `pt`, both inclusive.
    run_date picks the shop and sales snapshots; cohort_day is the day whose
    abandoned rejections anchor the relisting and follow-up reports, and
    catalog_day is the catalog snapshot read for it (the day before).
    followup_days is a calendar window that counts the cohort day itself.
    seed fixes every random sample.
    """

    start_day: str = "2021-11-01"
    end_day: str = "2021-12-01"
    run_date: str = "2022-01-20"
    new_merchant_since: str = "2021-10-01"
    cohort_day: str = "2021-11-01"
    catalog_day: str = "2021-10-31"
    followup_days: int = 3
    sample_size: int = 250
    trail_length: int = 10
    seed: int = 42

    def with_(self, **changes) -> "RunParams":
        return replace(self, **changes)

    @property
    def run_tag(self) -> str:
        """Compact run date, used to name staged tables."""
        return self.run_date.replace("-", "")

    def period_days(self) -> list[str]:
        return day_range(self.start_day, self.end_day)


def day_range(start: str, end: str) -> list[str]:
    """Inclusive list of yyyy-MM-dd days from start to end."""
    a = _dt.date.fromisoformat(start)
    b = _dt.date.fromisoformat(end)
    return [(a + _dt.timedelta(days=i)).isoformat() for i in range((b - a).days + 1)]


def shift_day(day: str, days: int) -> str:
    return (_dt.date.fromisoformat(day) + _dt.timedelta(days=days)).isoformat()


def unix_day(day: str) -> int:
    """Days since 1970-01-01 of a yyyy-MM-dd day."""
    return (_dt.date.fromisoformat(day) - _dt.date(1970, 1, 1)).days
