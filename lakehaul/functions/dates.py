"""Dates relative to the run date, so that a daily load can reuse the same filter condition.

A placeholder is an anchor in braces with an optional offset in days, such as `{hoje-3d}`.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each placeholder anchor to the period that the run date is truncated to and an offset in days.
ANCHORS = {
    "hoje": ("day", 0),
    "ontem": ("day", -1),
    "inicio_mes": ("month", 0),
    "inicio_ano": ("year", 0),
}
# English aliases for the anchors. Valid in code, but not in condition strings.
ALIASES = {
    "today": "hoje",
    "yesterday": "ontem",
    "month_start": "inicio_mes",
    "year_start": "inicio_ano",
}
# Matches a placeholder. Group 1 captures the anchor and group 2 the signed offset.
PLACEHOLDER = r"\{(" + "|".join(ANCHORS) + r")(?:([+-][0-9]+)d)?\}"


@dataclass(frozen=True)
class RelativeDate:
    """An offset in days from the run date truncated to its day, month or year."""

    period: str
    days: int = 0

    @classmethod
    def of(cls, anchor: str, offset: int | str | None = None) -> RelativeDate:
        """Create a relative date from an anchor name or its English alias, plus `offset` days."""
        name = ALIASES.get(anchor, anchor)
        if name not in ANCHORS:
            raise ValueError(f"unknown date anchor {anchor!r}")
        period, base_offset = ANCHORS[name]
        return cls(period, base_offset + int(offset or 0))

    @classmethod
    def parse(cls, placeholder: str) -> RelativeDate:
        """Parse a single placeholder, such as `{hoje-3d}`. Raise `ValueError` for any other input."""
        match = re.fullmatch(PLACEHOLDER, placeholder)
        if match is None:
            raise ValueError(f"{placeholder!r} is not a date placeholder")
        return cls.of(*match.groups())

    def on(self, run_date: date) -> date:
        """Resolve against `run_date`. Raise `ValueError` if the result is outside years 1 to 9999."""
        day_of_period = {
            "day": 1,
            "month": run_date.day,
            "year": run_date.timetuple().tm_yday,
        }[self.period]
        ordinal = run_date.toordinal() - (day_of_period - 1) + self.days
        if not date.min.toordinal() <= ordinal <= date.max.toordinal():
            raise ValueError(
                f"{self.days} days from the {self.period} of {run_date} is not a date"
            )
        return date.fromordinal(ordinal)

    def column(self, run_date: Column) -> Column:
        """Resolve against a column of run dates."""
        return F.date_add(
            run_date if self.period == "day" else F.trunc(run_date, self.period),
            self.days,
        )


def relative_date(anchor: str, days: int = 0, run_date: Column | None = None) -> Column:
    """Resolve an anchor such as `month_start` against `run_date` (today by default) and add `days`."""
    return RelativeDate.of(anchor, days).column(
        F.current_date() if run_date is None else run_date
    )


def resolve_condition(condition: str | None, run_date: date) -> str | None:
    """Replace each placeholder in a condition with its YYYY-MM-DD date, leaving other text unchanged."""
    return condition and re.sub(
        PLACEHOLDER,
        lambda match: str(RelativeDate.parse(match[0]).on(run_date)),
        condition,
    )


def count_placeholders(condition: Column) -> Column:
    """Count the placeholders in a condition, including duplicates. Return 0 for null."""
    return F.coalesce(F.regexp_count(condition, F.lit(PLACEHOLDER)), F.lit(0))


def extract_mistyped_placeholders(condition: Column) -> Column:
    """Return an array of the innermost `{...}` tokens that are not valid placeholders."""
    tokens = F.regexp_extract_all(condition, F.lit(r"\{[^{}]*\}"), 0)
    return F.filter(tokens, lambda token: ~token.rlike(PLACEHOLDER))


def resolve_condition_column(condition: Column, run_date: Column) -> Column:
    """Column equivalent of `resolve_condition`. Return null if any date is outside years 1 to 9999."""
    anchor_dates = F.create_map(
        *[
            part
            for name in ANCHORS
            for part in (F.lit(name), relative_date(name, 0, run_date))
        ]
    )

    def resolve_placeholder(anchor: Column, offset: Column) -> Column:
        start = anchor_dates[anchor]
        days = F.when(offset == "", 0).otherwise(offset.try_cast("int"))
        in_range = days.between(
            F.datediff(F.lit(str(date.min)), start),
            F.datediff(F.lit(str(date.max)), start),
        )
        return F.when(in_range, F.date_add(start, days).cast("string"))

    anchors, offsets = (
        F.regexp_extract_all(condition, F.lit(PLACEHOLDER), group) for group in (1, 2)
    )
    dates = F.array_append(F.zip_with(anchors, offsets, resolve_placeholder), "")
    fragments = F.zip_with(
        F.split(condition, PLACEHOLDER),
        dates,
        lambda text, date_str: F.concat(text, date_str),
    )
    resolved = F.aggregate(
        fragments, F.lit(""), lambda acc, fragment: F.concat(acc, fragment)
    )
    return F.when(condition.contains("{"), resolved).otherwise(condition)
