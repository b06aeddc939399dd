import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import make_df, collect_sorted
from tillworks.operators.mutations import (
    conform_to_schema,
    retype_column,
    update_from,
    update_where,
)


def test_missing_columns_are_filled_with_default_or_null(spark):
    schema = StructType.fromDDL("id bigint, paid boolean, note string")
    df = conform_to_schema(make_df(spark, "id int", [(1,)]), schema, {"paid": False})
    assert (df.schema.simpleString(), collect_sorted(df)) == (
        schema.simpleString(),
        [(1, False, None)],
    )


def test_unknown_column_raises(spark):
    with pytest.raises(ValueError, match="no column named typo"):
        conform_to_schema(make_df(spark, "typo int", []), StructType.fromDDL("id int"))


def test_assignments_use_pre_update_values(spark):
    df = make_df(spark, "a int, b int", [(1, 2), (5, 6), (None, 7)])
    swapped = update_where(df, F.col("a") < 3, {"a": F.col("b"), "b": F.col("a")})
    assert collect_sorted(swapped) == [(None, 7), (2, 1), (5, 6)]


def test_update_can_assign_null_and_preserves_unmatched_rows(spark):
    target = make_df(
        spark,
        "id int, value string",
        [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (None, "e")],
    )
    source = make_df(
        spark,
        "id int, new string",
        [(1, None), (2, "x"), (4, "y"), (9, "z"), (None, "n")],
    )
    updated = update_from(
        target, source, ["id"], {"value": F.col("new")}, where=F.col("value") != "d"
    )
    assert collect_sorted(updated) == [
        (None, "e"),
        (1, None),
        (2, "x"),
        (3, "c"),
        (4, "d"),
    ]


def test_retype_column_reports_failed_casts(spark):
    df = make_df(spark, "id int, n string", [(1, "5"), (2, "five"), (3, None)])
    converted, failed_casts = retype_column(
        df, "n", lambda column: column.try_cast("int")
    )
    assert (collect_sorted(converted), collect_sorted(failed_casts)) == (
        [(1, 5), (2, None), (3, None)],
        [(2, "five")],
    )
