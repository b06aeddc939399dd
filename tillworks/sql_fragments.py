"""DuckDB SQL fragments shared by the domains' ``sql`` modules.

Those modules define each entry point's expected output as a reference query over the input tables, written for
clarity rather than speed. Tests compare the two results; no job uses these queries.
"""

from __future__ import annotations


def surrogate_key(entity: str, *columns: str) -> str:
    """Return SQL that derives an entity's UUID from its non-null natural key columns."""
    parts = ", ".join(
        f"strlen({column}::VARCHAR) || ':' || {column}" for column in columns
    )
    digest = f"sha256(concat_ws('|', '{entity}', {parts}))"
    return rf"regexp_replace({digest}, '^(.{{8}})(.{{4}})(.{{3}})(.{{3}})(.{{12}}).*', '\1-\2-8\3-8\4-\5')"


def rounded_quotient(dividend: str, divisor: str) -> str:
    """Return SQL for integer division rounded half away from zero. A zero divisor yields null."""
    numerator = f"({dividend})::HUGEINT"
    denominator = f"nullif(({divisor})::HUGEINT, 0)"
    return f"(sign({numerator}) * sign({denominator}) * ((2 * abs({numerator}) + abs({denominator})) // (2 * abs({denominator}))))::BIGINT"


def ratio(dividend: str, divisor: str, result_type: str = "DECIMAL(12,2)") -> str:
    """Return SQL that divides amounts with up to two decimal places and rounds the result to two places."""
    hundredths = rounded_quotient(
        f"({dividend})::DECIMAL(30,2) * 10000", f"({divisor})::DECIMAL(30,2) * 100"
    )
    return f"({hundredths}::DECIMAL(30,0) * 0.01)::{result_type}"


def parse_strict_date(text: str) -> str:
    """Return SQL that parses a valid date in exact yyyy-MM-dd format. Any other string yields null."""
    well_formed = (
        rf"regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} >= '0001'"
    )
    return f"CASE WHEN {well_formed} THEN try_cast({text} AS DATE) END"


def procedure_calls_subquery(procedure: str) -> str:
    """Return a subquery of one procedure's deduplicated calls, numbered by ``call_no`` in the order they apply."""
    return f"""(
        SELECT *, row_number() OVER (ORDER BY called_at, call_id) AS call_no
        FROM (SELECT DISTINCT * FROM call_log WHERE proc_name = '{procedure}'))"""
