"""Column expressions: built-in Spark functions composed into the domain's scalar rules."""

from playlens.functions.columns import (
    clamp,
    clock_display,
    clock_seconds,
    fixed_width_bin,
    matchup_label,
    matchup_teams,
    na_text,
    percent,
    plain_number,
    row_label,
    score_line,
    whole_number,
)

__all__ = [
    "clamp",
    "clock_display",
    "clock_seconds",
    "fixed_width_bin",
    "matchup_label",
    "matchup_teams",
    "na_text",
    "percent",
    "plain_number",
    "row_label",
    "score_line",
    "whole_number",
]
