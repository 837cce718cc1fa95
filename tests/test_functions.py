"""Column helpers: UTC dates and hours whatever the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from keepsake.functions.timecols import to_micros, ts_lit, utc_date, utc_hour, whole_seconds_between


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/Los_Angeles"])
def test_utc_date_and_hour_ignore_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        t = to_micros(datetime(2026, 12, 31, 23, 45, 10, tzinfo=timezone.utc))
        start = to_micros(datetime(2026, 12, 31, 23, 45, 12, 900000, tzinfo=timezone.utc))
        row = spark.range(1).select(
            utc_date(ts_lit(t)).alias("d"),
            F.unix_micros(utc_hour(ts_lit(t))).alias("h"),
            whole_seconds_between(ts_lit(t), ts_lit(start)).alias("ahead"),
            whole_seconds_between(ts_lit(start), ts_lit(t)).alias("behind"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.d == date(2026, 12, 31)
    assert row.h == to_micros(datetime(2026, 12, 31, 23, tzinfo=timezone.utc))
    assert (row.ahead, row.behind) == (2, -2)
