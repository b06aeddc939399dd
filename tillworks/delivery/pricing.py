"""Reports on dish price periods. A period is an inclusive range of whole days; a null end date means open-ended."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.arithmetic import or_zero
from tillworks.functions.dates import day_of

# Up to this many periods, scanning all of them for each boundary date is cheaper than a shuffle.
_MAX_PERIODS_FOR_SCAN = 64
# Offsetting by the midpoint of this bit range makes the epoch day of any timestamp positive.
_DAY_BITS = 28


def compute_monthly_revenue(order_lines: DataFrame, dishes: DataFrame) -> DataFrame:
    """Compute line count, quantity and revenue per restaurant and month, using the price valid on the order date.

    If periods overlap, the latest start takes precedence, then the highest price. Lines are pre-aggregated by dish
    and day, so even a best seller needs only one price lookup per day and lines never fan out across periods.
    """
    day = F.col("day")
    return (
        order_lines.where("count IS NOT NULL AND order_dt IS NOT NULL")
        .groupBy(F.col("item").alias("object_id"), day_of("order_dt").alias("day"))
        .agg(F.count("*").alias("n_lines"), F.sum("count").alias("quantity"))
        .join(dishes, "object_id")
        .withColumn("price", _price_on(day))
        .groupBy("rest_id", F.trunc(day, "month").alias("month_start"))
        .agg(
            F.sum("n_lines").alias("n_lines"),
            or_zero(F.sum(F.when(F.isnull("price"), F.col("n_lines")))).alias(
                "n_unpriced"
            ),
            F.sum("quantity").alias("quantity"),
            or_zero(F.sum(F.col("quantity") * F.col("price")))
            .cast("decimal(32,2)")
            .alias("revenue"),
        )
    )


def find_price_history_issues(
    dishes: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Find dishes with price gaps or overlaps from ``start_date`` to ``end_date``, or multiple open-ended periods.

    Runs a single sweep-line pass over each dish's sorted period boundaries, with no shuffle or per-day explode.
    """
    start, end = F.lit(start_date), F.lit(end_date)
    periods = F.coalesce("prices", F.array())
    valid_periods = F.filter(
        periods, lambda period: _is_priced_in_range(period, start, end)
    )

    def make_event(day: Column, delta: int) -> Column:
        return F.struct(day.alias("day"), F.lit(delta).alias("change"))

    events = F.concat(
        F.transform(
            valid_periods,
            lambda period: make_event(
                F.greatest(period["date_begin"].cast("date"), start), 1
            ),
        ),
        F.transform(
            valid_periods,
            lambda period: make_event(
                F.least(period["date_end"].cast("date"), end) + 1, -1
            ),
        ),
        F.array(make_event(F.lit(end_date + timedelta(1)), 0)),
    )

    def make_state(
        day: Column,
        depth: Column,
        gap_days: Column,
        overlap_days: Column,
        first_bad_day: Column,
    ) -> Column:
        return F.struct(
            day.alias("day"),
            depth.alias("depth"),
            gap_days.alias("gap_days"),
            overlap_days.alias("overlap_days"),
            first_bad_day.alias("first_bad_day"),
        )

    def apply_event(state: Column, event: Column) -> Column:
        days = F.datediff(event["day"], state["day"])
        depth = state["depth"]
        return make_state(
            event["day"],
            depth + event["change"],
            state["gap_days"] + F.when(depth == 0, days).otherwise(0),
            state["overlap_days"] + F.when(depth > 1, days).otherwise(0),
            F.coalesce(
                state["first_bad_day"], F.when((days > 0) & (depth != 1), state["day"])
            ),
        )

    zero = F.lit(0)
    final_state = F.aggregate(
        F.sort_array(events),
        make_state(start, zero, zero, zero, F.lit(None).cast("date")),
        apply_event,
    )
    n_open = F.size(F.filter(periods, lambda period: period["date_end"].isNull()))
    # Unpack the struct with a generator to block predicate pushdown, which would re-evaluate the sweep.
    return (
        dishes.select(
            "object_id", F.inline(F.array(final_state)), n_open.alias("n_open")
        )
        .where("first_bad_day IS NOT NULL OR n_open > 1")
        .drop("day", "depth")
    )


def build_price_timeline(dishes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history with one row per dish and contiguous date range at the same price.

    A price can change only on a period's start date or the day after its end, so only those dates are evaluated.
    Days without a price remain gaps. ``valid_to`` is null for an open-ended range.
    """
    prices = F.col("prices")
    exclusive_ends = F.transform(
        prices["date_end"].cast("array<date>"), lambda day: day + 1
    )
    boundaries = F.array_compact(
        F.array_union(prices["date_begin"].cast("array<date>"), exclusive_ends)
    )
    boundary_prices = F.transform(
        F.sort_array(boundaries),
        lambda day: F.struct(day.alias("day"), _price_on(day).alias("price")),
    )
    short_histories = dishes.where(
        F.array_size(prices) <= _MAX_PERIODS_FOR_SCAN
    ).select("object_id", boundary_prices.alias("priced"))
    long_histories = _resolve_prices_by_blocks(
        dishes.where(F.array_size(prices) > _MAX_PERIODS_FOR_SCAN), boundaries
    )
    changes = F.filter(
        "priced",
        lambda boundary, i: ~boundary["price"].eqNullSafe(
            F.get("priced", i - 1)["price"]
        ),
    )

    def make_interval(change: Column, i: Column) -> Column:
        valid_to = F.get("changes", i + 1)["day"] - 1
        fields = [
            change["price"].alias("price"),
            change["day"].alias("valid_from"),
            valid_to.alias("valid_to"),
        ]
        return F.when(change["price"].isNotNull(), F.struct(*fields))

    return (
        short_histories.unionByName(long_histories)
        .withColumn("changes", changes)
        .select(
            "object_id",
            F.posexplode(F.array_compact(F.transform("changes", make_interval))),
        )
        .select("object_id", (F.col("pos") + 1).alias("version"), "col.*")
    )


def _resolve_prices_by_blocks(dishes: DataFrame, days: Column) -> DataFrame:
    """Return each dish's prices on ``days`` as a sorted ``priced`` array, at a cost linear in its period count.

    A block is a dyadic interval: an aligned range of 1, 2, 4, ... days. A period decomposes into at most two blocks
    per level, and a day falls in exactly one block per level, so the range join becomes an equi-join.
    """
    level = F.col("level")
    day_offset = 1 << _DAY_BITS - 1
    levels = F.explode(F.sequence(F.lit(0), F.lit(_DAY_BITS))).alias("level")

    def to_block_index(epoch_day: Column) -> Column:
        return F.call_function("shiftright", epoch_day + day_offset, level)

    def to_epoch_day(day: Column) -> Column:
        return F.unix_date(day.cast("date"))

    period = F.col("period")
    # At each level, find the first and last blocks fully inside the period and keep those no larger block covers.
    first_block = to_block_index(to_epoch_day(period["date_begin"]) - 1) + 1
    last_block = (
        to_block_index(
            F.coalesce(to_epoch_day(period["date_end"]) + 1, F.lit(day_offset))
        )
        - 1
    )
    edge_blocks = F.array_compact(
        F.array(
            F.when(first_block % 2 == 1, first_block),
            F.when(last_block % 2 == 0, last_block),
        )
    )
    block_prices = (
        dishes.select("object_id", F.explode("prices").alias("period"))
        .select("*", levels)
        .where(period["price"].isNotNull() & (first_block <= last_block))
        .withColumn("block", F.explode(edge_blocks))
        .groupBy("object_id", "level", "block")
        .agg(F.max(_period_priority(period)).alias("rank"))
    )
    return (
        dishes.select("object_id", F.explode(days).alias("day"))
        .select("*", levels)
        .withColumn("block", to_block_index(to_epoch_day(F.col("day"))))
        .join(block_prices, ["object_id", "level", "block"], "left")
        .groupBy("object_id", "day")
        .agg(F.max("rank")["price"].alias("price"))
        .groupBy("object_id")
        .agg(F.sort_array(F.collect_list(F.struct("day", "price"))).alias("priced"))
    )


def _period_priority(period: Column) -> Column:
    return F.struct(
        period["date_begin"].alias("date_begin"), period["price"].alias("price")
    )


def _price_on(day: Column) -> Column:
    """Return the price valid on ``day``, or null if none. Overlaps resolve by latest start, then highest price."""

    def get_priority_if_valid(period: Column) -> Column:
        return F.when(_is_priced_in_range(period, day, day), _period_priority(period))

    return F.array_max(F.transform("prices", get_priority_if_valid))["price"]


def _is_priced_in_range(
    period: Column, range_start: Column, range_end: Column
) -> Column:
    """Check whether a period has a price and overlaps the inclusive range ``range_start`` to ``range_end``."""
    begin = period["date_begin"].cast("date")
    end = period["date_end"].cast("date")
    return (
        period["price"].isNotNull()
        & begin.isNotNull()
        & (F.greatest(begin, range_start) <= F.least(end, range_end))
    )
