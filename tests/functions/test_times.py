from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import functions as F

from lakehaul.functions import times
from lakehaul.operators.frames import create_local_dataframe
from tests.billing_data import NAIVE_TIMESTAMPS
from tests.support import collect_dicts


def test_timestamp_ntz_arithmetic_ignores_session_timezone(spark, far_from_utc):
    timestamp_col = F.col("moment")
    actual_df = create_local_dataframe(
        spark, [(value,) for value in NAIVE_TIMESTAMPS], "moment timestamp_ntz"
    ).select(
        times.timestamp_ntz_to_micros(timestamp_col).alias("micros"),
        times.micros_to_timestamp_ntz(
            times.timestamp_ntz_to_micros(timestamp_col)
        ).alias("restored"),
        times.truncate_to_seconds(timestamp_col).alias("second"),
        times.truncate_to_seconds(timestamp_col, 3600).alias("hour"),
        times.utc_date(times.timestamp_ntz_to_utc(timestamp_col)).alias("day"),
    )
    assert collect_dicts(actual_df) == [
        {
            "micros": (value - datetime(1970, 1, 1)) // timedelta(microseconds=1),
            "restored": value,
            "second": value.replace(microsecond=0),
            "hour": value.replace(minute=0, second=0, microsecond=0),
            "day": value.date(),
        }
        for value in NAIVE_TIMESTAMPS
    ]


def test_exact_literal_preserves_timestamp_in_dst_gap(spark, far_from_utc):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    ntz_literal = times.exact_literal(dst_gap_time)
    utc_literal = times.exact_literal(dst_gap_time.replace(tzinfo=UTC))
    actual = (
        spark.range(1)
        .select(
            ntz_literal.cast("string"),
            times.timestamp_ntz_to_utc(ntz_literal) == utc_literal,
        )
        .first()
    )
    assert tuple(actual) == ("2024-03-10 02:30:00", True)
