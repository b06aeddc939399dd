from datetime import date, datetime

from pyspark.sql import functions as F

from tests.support import evaluate
from tillworks.functions.dates import (
    anniversary,
    quarter_label,
    strict_date,
    seconds_between,
)


def test_strict_date_parses_only_valid_iso_dates(spark):
    valid = ["1990-12-31", "2000-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]
    invalid = [
        "1900-02-29",
        "0000-01-01",
        "1990-1-1",
        "1990-12-31\n",
        " 1990-12-31",
        "1990-12-31T",
        "1990",
        "",
        None,
    ]
    parsed = evaluate(
        spark,
        "text string",
        [(text,) for text in valid + invalid],
        strict_date(F.col("text")),
    )
    assert parsed == [date.fromisoformat(text) for text in valid] + [None] * len(
        invalid
    )


def test_leap_day_anniversary_is_march_first_in_non_leap_years(spark):
    leap_day = [(date(2000, 2, 29),)]
    assert evaluate(spark, "day date", leap_day, anniversary(F.col("day"), 21)) == [
        date(2021, 3, 1)
    ]
    assert evaluate(spark, "day date", leap_day, anniversary(F.col("day"), 4)) == [
        date(2004, 2, 29)
    ]


def test_quarter_start_is_inclusive(spark):
    timestamps = [
        (datetime(2021, 3, 31, 23, 59, 59, 999_999),),
        (datetime(2021, 4, 1),),
        (datetime(33, 12, 1),),
        (None,),
    ]
    labels = evaluate(spark, "at timestamp_ntz", timestamps, quarter_label(F.col("at")))
    assert labels == ["y2021q1", "y2021q2", "y0033q4", "undated"]


def test_durations_ignore_daylight_saving(spark):
    dst_interval = [
        (datetime(2021, 3, 14, 1, 30), datetime(2021, 3, 14, 3, 30, 0, 999_999))
    ]
    assert evaluate(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        dst_interval,
        seconds_between(F.col("a"), F.col("b")),
    ) == [7200]
