import csv
import itertools
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from tests.support import make_df, sort_rows, collect_sorted
from tillworks.sources.csv_files import read_csv, write_csv

SPECIAL_CHARACTERS = [
    "",
    "a",
    " ",
    "\t",
    ",",
    '"',
    "'",
    "\\",
    "\n",
    "\r",
    "#",
    "\0",
    "\ufeff",
    "\u2028",
    "😀",
]


def test_special_characters_round_trip(spark, tmp_path):
    texts = {
        "".join(chars) for chars in itertools.product(SPECIAL_CHARACTERS, repeat=3)
    } | {None, "null", "x" * 10**6}
    df = make_df(spark, "first string, last string", [(text, text) for text in texts])
    write_csv(df, str(tmp_path / "out"))
    assert collect_sorted(
        read_csv(spark, str(tmp_path / "out"), df.schema)
    ) == sort_rows((t, t, None) for t in texts)


def test_decimals_microseconds_and_historical_dates_round_trip(spark, tmp_path):
    timestamps = [
        datetime(1, 1, 1),
        datetime(1582, 10, 10, 0, 0, 0, 1),
        datetime(2021, 3, 14, 2, 30, 0, 120_000),
        None,
    ]
    records = [
        (-(2**63), Decimal("-9999999999.99"), timestamp) for timestamp in timestamps
    ]
    df = make_df(spark, "id bigint, amount decimal(12,2), at timestamp_ntz", records)
    write_csv(df, str(tmp_path / "out"))
    assert collect_sorted(
        read_csv(spark, str(tmp_path / "out"), df.schema), *df.columns
    ) == sort_rows(records)


def test_output_is_readable_by_stdlib_csv_reader(spark, tmp_path):
    texts = ['say "hi", twice', "two\nlines", "cr\ralone", " padded ", "back\\slash"]
    write_csv(
        make_df(spark, "text string, n int", [(text, 1) for text in texts]).coalesce(1),
        str(tmp_path / "out"),
    )
    with next(tmp_path.glob("out/*.csv")).open(newline="") as file:
        assert list(csv.reader(file)) == [
            ["text", "n"],
            *[[text, "1"] for text in texts],
        ]


def test_header_order_mismatch_raises(spark, tmp_path):
    (tmp_path / "part.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("a int, b int")).collect()
