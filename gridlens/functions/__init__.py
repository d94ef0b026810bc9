"""Column expressions shared by the operators (all built-in, JVM-side)."""

from gridlens.functions.columns import (
    epoch_hours,
    intensity,
    parse_period,
    parse_value,
    rejection_reason,
    share,
    whole_number,
)

__all__ = [
    "epoch_hours", "intensity", "parse_period", "parse_value", "rejection_reason", "share",
    "whole_number",
]
