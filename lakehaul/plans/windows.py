"""Define load windows relative to the run date and measure their coverage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakehaul.functions.dates import RelativeDate
from lakehaul.functions.names import quoted, string_literal
from lakehaul.functions.times import truncate_to_seconds
from lakehaul.operators.frames import exact_sum
from lakehaul.plans.ranges import KeyRange


@dataclass(frozen=True)
class DateWindow:
    """A window from midnight on `start` (inclusive) to midnight on `end` (exclusive).

    Each bound is a relative date placeholder such as `{hoje-3d}`, or None if unbounded.
    """

    start: str | None = None
    end: str | None = None

    def on(self, run_date: date) -> KeyRange:
        """Resolve the window to a date range for `run_date`."""
        lo, hi = (
            RelativeDate.parse(bound).on(run_date) if bound else None
            for bound in (self.start, self.end)
        )
        return KeyRange(lo, hi)

    def holds(self, column: str, run_date: date) -> Column:
        """Build the window's filter for a DATE or TIMESTAMP_NTZ column. Supports predicate pushdown."""
        return self.on(run_date).holds(column)


def window_bounds(
    df: DataFrame,
    key: str,
    date_column: str,
    windows: Mapping[str, DateWindow | None],
    run_date: date,
) -> DataFrame:
    """Compute the row count, key bounds and time bounds (truncated to seconds) of each named window in one scan.

    A window of None represents an unfiltered load, which includes rows with a null date.
    """
    flags = {
        f"_in_{index}": window.holds(date_column, run_date) if window else F.lit(True)
        for index, window in enumerate(windows.values())
    }
    flagged_df = df.withColumns(
        {"_key": F.col(quoted(key)), "_time": F.col(quoted(date_column)), **flags}
    )
    struct_exprs = [
        f"""struct({string_literal(name)} AS window_name, count_if({in_window}) AS n_rows,
                   min(_key) FILTER (WHERE {in_window}) AS min_key, max(_key) FILTER (WHERE {in_window}) AS max_key,
                   min(_time) FILTER (WHERE {in_window}) AS _min, max(_time) FILTER (WHERE {in_window}) AS _max)"""
        for name, in_window in zip(windows, flags)
    ]
    bounds_df = flagged_df.selectExpr(
        f"array({', '.join(struct_exprs)}) AS records"
    ).selectExpr("inline(records)")
    time_bounds = {
        f"{bound}_{date_column}": truncate_to_seconds(F.col(f"_{bound}"))
        for bound in ("min", "max")
    }
    return bounds_df.withColumns(time_bounds).drop("_min", "_max")


def lookback_coverage(
    df: DataFrame,
    date_column: str,
    arrival_column: str,
    amount_column: str,
    lookback_days: Sequence[int],
) -> DataFrame:
    """Compute the rows captured, rows missed and amount missed by a nightly load for each lookback period.

    A row is first visible to the run on the day after its `arrival_column` value. It is missed if its
    business date (`date_column`) is null or already outside the lookback window by then.
    """
    age_expr = f"datediff(CAST({quoted(arrival_column)} AS DATE), CAST({quoted(date_column)} AS DATE)) + 1 AS age"
    by_age_df = df.groupBy(F.expr(age_expr)).agg(
        F.count("*").alias("n_rows"), exact_sum(amount_column).alias("amount")
    )
    struct_exprs = [
        f"""struct({days:d} AS lookback_days,
                   coalesce(sum(IF(age <= {days:d}, n_rows, 0)), 0) AS rows_caught,
                   coalesce(sum(IF(age <= {days:d}, 0, n_rows)), 0) AS rows_missed,
                   coalesce(sum(IF(age <= {days:d}, NULL, amount)), 0) AS amount_missed)"""
        for days in lookback_days
    ]
    return by_age_df.selectExpr(
        f"array({', '.join(struct_exprs)}) AS records"
    ).selectExpr("inline(records)")
