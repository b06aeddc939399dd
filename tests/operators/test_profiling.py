from tests.support import make_df, collect_sorted
from tillworks.operators.profiling import profile_columns, fingerprint


def test_fingerprint_ignores_row_order_but_not_duplicates_or_null_position(spark):
    def fingerprint_rows(*rows):
        return fingerprint(make_df(spark, "a int, b int", rows))

    assert fingerprint_rows((1, None), (2, 3)) == fingerprint_rows((2, 3), (1, None))
    assert fingerprint_rows((1, None)) != fingerprint_rows((None, 1))
    assert fingerprint_rows((1, 1), (1, 1), (2, 2)) != fingerprint_rows(
        (1, 1), (2, 2), (2, 2)
    )


def test_profile_counts_code_points_and_includes_empty_tables(spark):
    tables = {
        "full": make_df(
            spark, "text string, n int", [("😀é", 1), ("😀é", 1), ("", None), (None, 2)]
        ),
        "empty": make_df(spark, "text string", []),
    }
    expected = [
        ("empty", "text", 0, 0, 0, 0),
        ("full", "n", 4, 1, 2, None),
        ("full", "text", 4, 1, 2, 4),
    ]
    assert collect_sorted(profile_columns(tables)) == expected
