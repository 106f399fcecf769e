"""Column expressions used across the jobs."""

from reviewlens.functions.expressions import (
    approval_is_new,
    channel_of,
    epoch_day,
    epoch_hour_text,
    epoch_text,
    sample_order,
    status_label,
)

__all__ = [
    "approval_is_new",
    "channel_of",
    "epoch_day",
    "epoch_hour_text",
    "epoch_text",
    "sample_order",
    "status_label",
]
