"""Business rules for project closures, closure bonuses and work entries."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.arithmetic import or_zero, truncated_quotient
from tillworks.functions.dates import day_of
from tillworks.operators.mutations import update_from
from tillworks.operators.spreading import lookup
from tillworks.plans.staging import stage
from tillworks.sources.calls import CALL_ORDER_COLUMNS

# Fraction of a project's unused hours awarded to its team, and the cap per member.
BONUS_SHARE = Decimal("0.75")
MAX_BONUS_HOURS = 16

# Valid range of hours per entry, and the hours and age in days above which an entry is flagged for review.
MIN_HOURS = 1
MAX_HOURS = 24
REVIEW_THRESHOLD_HOURS = 16
REVIEW_THRESHOLD_DAYS = 7


def validate_closures(projects: DataFrame, calls: DataFrame) -> DataFrame:
    """Add each call's ``outcome``: 'closed' for the first call on an active project, else the rejection reason."""
    call_order = F.struct(*CALL_ORDER_COLUMNS)
    first_calls = calls.groupBy("project_id").agg(F.min(call_order).alias("first_call"))
    matched_projects = first_calls.join(
        _rename_id_to_project_id(projects), "project_id"
    )
    outcome = (
        F.when(F.isnull("first_call"), "unknown_project")
        .when(
            ~F.col("is_active") | (call_order > F.col("first_call")), "already_closed"
        )
        .otherwise("closed")
    )
    return lookup(calls, matched_projects, ["project_id"], "left").select(
        *calls.columns, outcome.alias("outcome")
    )


def apply_closures(projects: DataFrame, closures: DataFrame) -> DataFrame:
    """Return ``projects`` with ``is_active`` set to false for those in ``closures``."""
    closed_ids = closures.select(F.col("project_id").alias("id"))
    return update_from(projects, closed_ids, ["id"], {"is_active": F.lit(False)})


def validate_entries(
    projects: DataFrame, calls: DataFrame, closures: DataFrame | None = None
) -> DataFrame:
    """Add each entry's ``outcome`` and, if it is accepted, ``required_review``.

    A project counts as closed if it is inactive or has an earlier call in ``closures``. Null conditions never
    match, so entries with unknown projects or null hours are accepted; the constraint checks report those.
    """
    states = _rename_id_to_project_id(projects)
    is_closed = ~F.col("is_active")
    if closures is not None:
        call_order = F.struct(*CALL_ORDER_COLUMNS)
        states = states.join(
            closures.select("project_id", call_order.alias("closing")),
            "project_id",
            "left",
        )
        is_closed |= F.col("closing") < call_order
    hours = F.col("work_hours")
    outcome = (
        F.when(is_closed, "project_closed")
        .when(~hours.between(MIN_HOURS, MAX_HOURS), "invalid_hours")
        .otherwise("accepted")
    )
    needs_review = (hours > REVIEW_THRESHOLD_HOURS) | ~F.datediff(
        day_of("called_at"), "work_date"
    ).between(0, REVIEW_THRESHOLD_DAYS)
    return (
        lookup(calls, states, ["project_id"], "left")
        .select(*calls.columns, outcome.alias("outcome"))
        .withColumn(
            "required_review",
            F.when(F.col("outcome") == "accepted", needs_review.eqNullSafe(True)),
        )
    )


def build_bonus_rows(
    projects: DataFrame, work_logs: DataFrame, closures: DataFrame
) -> DataFrame:
    """Build a work log row for each member of each closed project whose per-member bonus is at least one hour."""
    closed_projects = closures.join(
        _rename_id_to_project_id(projects), "project_id"
    ).select("project_id", "estimated_time", day_of("called_at").alias("work_date"))
    member_hours = stage(
        lookup(_sum_hours_per_member(work_logs), closures, ["project_id"], "left_semi")
    )
    project_bonuses = (
        _summarize_teams(member_hours)
        .join(closed_projects, "project_id")
        .select("project_id", "work_date", _bonus_hours().alias("work_hours"))
        .where(F.col("work_hours") >= 1)
    )
    member_bonuses = lookup(
        member_hours.where("employee_id IS NOT NULL"), project_bonuses, ["project_id"]
    )
    return member_bonuses.select("project_id", "employee_id", "work_date", "work_hours")


def summarize_project_activity(
    projects: DataFrame,
    work_logs: DataFrame,
    closures: DataFrame,
    entries: DataFrame,
    bonuses: DataFrame,
) -> DataFrame:
    """Return each project's closure time, accepted and rejected entry counts, logged hours, team size and bonus.

    ``work_logs`` must already include the accepted entries and bonus rows; bonuses are excluded from logged hours.
    """
    is_accepted = F.col("outcome") == "accepted"
    summaries = [
        closures.select("project_id", F.col("called_at").alias("closed_at")),
        entries.groupBy("project_id").agg(
            F.count_if(is_accepted).alias("n_accepted"),
            F.count_if(~is_accepted).alias("n_refused"),
        ),
        _summarize_teams(_sum_hours_per_member(work_logs)),
        bonuses.groupBy("project_id").agg(
            F.max("work_hours").alias("bonus_hours"),
            F.sum("work_hours").alias("bonus_total"),
        ),
    ]
    activity = _rename_id_to_project_id(projects)
    for summary in summaries:
        activity = activity.join(summary, "project_id", "left")
    return activity.fillna(0).select(
        "project_id",
        "closed_at",
        "n_accepted",
        "n_refused",
        (F.col("logged_hours") - F.col("bonus_total")).alias("logged_hours"),
        "team_size",
        "bonus_hours",
    )


def _rename_id_to_project_id(projects: DataFrame) -> DataFrame:
    return projects.withColumnRenamed("id", "project_id")


def _sum_hours_per_member(work_logs: DataFrame) -> DataFrame:
    return work_logs.groupBy("project_id", "employee_id").agg(
        F.sum("work_hours").alias("hours")
    )


def _summarize_teams(member_hours: DataFrame) -> DataFrame:
    return member_hours.groupBy("project_id").agg(
        or_zero(F.sum("hours")).alias("logged_hours"),
        F.count("employee_id").alias("team_size"),
    )


def _bonus_hours() -> Column:
    """Return the capped whole bonus hours per member, or zero if there is no estimate, team or unused time."""
    bonus_pool = (F.col("estimated_time") - F.col("logged_hours")) * F.lit(BONUS_SHARE)
    hours_per_member = or_zero(
        truncated_quotient(bonus_pool, F.nullif(F.col("team_size"), F.lit(0)))
    )
    return F.greatest(F.least(hours_per_member, F.lit(MAX_BONUS_HOURS)), F.lit(0)).cast(
        "int"
    )
