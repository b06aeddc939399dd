import pytest

from tests.support import make_df, collect_sorted
from tillworks.operators.constraints import (
    ConstraintError,
    Domain,
    domain_violations,
    find_foreign_key_violations,
    find_primary_key_violations,
    require_no_violations,
)


def test_primary_key_check_reports_null_and_duplicate_keys(spark):
    df = make_df(
        spark,
        "a int, b string",
        [(1, "x"), (1, "x"), (1, "y"), (2, None), (None, None), (None, None)],
    )
    violations = find_primary_key_violations(df, ["a", "b"])
    assert collect_sorted(violations) == [
        (None, None, 2, "null_key"),
        (1, "x", 2, "duplicate"),
        (2, None, 1, "null_key"),
    ]


def test_foreign_key_check_ignores_null_keys(spark):
    child = make_df(spark, "parent_id int", [(1,), (2,), (2,), (None,)])
    parent = make_df(spark, "id int", [(1,), (1,), (None,)])
    assert collect_sorted(
        find_foreign_key_violations(child, "parent_id", parent, "id")
    ) == [(2, 2)]


def test_domain_check_lists_all_violations_per_row(spark):
    df = make_df(spark, "name string, hours int", [(None, 25), ("", None), ("a", 24)])
    violations = domain_violations(
        df, [Domain("name"), Domain("hours", nullable=True, allowed=range(1, 25))]
    )
    assert collect_sorted(violations) == [
        (None, 25, [("name", "not_null", None), ("hours", "allowed_value", "25")])
    ]


def test_error_lists_only_violated_constraints(spark):
    require_no_violations({"sound": spark.range(0)})
    with pytest.raises(ConstraintError, match=r"^broken: 2 violation\(s\)$"):
        require_no_violations({"sound": spark.range(0), "broken": spark.range(2)})
