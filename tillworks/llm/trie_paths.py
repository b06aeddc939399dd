"""Represent conversations as trie paths, splitting long ones into segments so that no task holds one in full.

A path stores its concatenated turn digests in ``path`` and the turn sizes in ``sizes``. A long conversation is split
at every multiple of a fixed depth; ``band`` is the 0-based segment index. Two zero-size labels connect the segments:

* A *link* starts every segment except the first. It is a digest of all preceding turns, so two segments share nodes
  exactly where their conversations do. A conversation that ends at a split point gets a final link-only segment, so
  that a link has the same members as the node at the split point.
* A *stub* ends every segment that is followed by a turn. It duplicates that turn and represents its whole subtree.

A stub's subtree totals are the sum of its members' *tails*: ``tail_saved`` tokens and ``tail_forks`` leaves beyond one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.arithmetic import or_zero, truncated_quotient
from tillworks.llm.texts import or_empty
from tillworks.operators.ordering import order_groups
from tillworks.plans.staging import stage

DIGEST_BYTES = 16

_SEGMENT_KEY = ["conv_id", "band"]
_TAIL_COLUMNS = ("tail_forks", "tail_saved")


def turns_to_steps(turns: DataFrame, *columns: Column) -> DataFrame:
    """Select each turn's ``conv_id``, ``turn``, ``digest`` and the given columns, dropping null conversation ids."""
    role = or_empty("role")
    digest = _digest(
        F.concat_ws(":", F.octet_length(role), role, or_empty("text"))
    ).alias("digest")
    return turns.select(
        F.col("conv_id").cast("bigint"), "turn", digest, *columns
    ).dropna(subset="conv_id")


def with_depth(steps: DataFrame) -> DataFrame:
    """Add ``depth``, the 1-based position of each step in its conversation's path."""
    ordered = order_groups(
        steps.withColumn("has_turn", F.isnotnull("turn")),
        ["conv_id"],
        ["has_turn", "turn", "digest"],
    )
    return ordered.with_row_number("depth").rows.drop("has_turn")


def build_full_paths(steps: DataFrame) -> DataFrame:
    """Build one path per conversation from steps with a ``size``. A null-digest step contributes only its ``conv_id``."""
    step = F.when(F.isnotnull("digest"), F.struct("turn", "digest", "size"))
    return _collect_segments(
        steps.select(
            "conv_id", F.lit(0).cast("bigint").alias("band"), step.alias("step")
        )
    )


def split_paths(steps: DataFrame, turns_per_piece: int) -> DataFrame:
    """Split each conversation into segments with links and stubs. Tail columns are initialized to zero."""
    depth, band = F.col("depth"), F.col("band")
    prev_band, step_band, next_band = (
        _depth_to_band(F.greatest(depth + shift, F.lit(1)), turns_per_piece)
        for shift in (-1, 0, 1)
    )
    banded_steps = with_depth(steps).withColumn(
        "band", F.explode(F.sequence(prev_band, next_band))
    )
    step = F.when(
        band <= step_band,
        F.struct(
            depth,
            "digest",
            F.when(band == step_band, F.col("size")).otherwise(0).alias("size"),
        ),
    )
    segments = stage(
        _collect_segments(banded_steps.select(*_SEGMENT_KEY, step.alias("step")))
    )

    linked_cols = {
        "path": F.concat("link", "path"),
        "sizes": F.array_prepend("sizes", F.lit(0).cast("bigint")),
    }
    return (
        segments.join(_compute_segment_links(segments, turns_per_piece), _SEGMENT_KEY)
        .withColumns(
            {
                name: F.when(band > 0, value).otherwise(F.col(name))
                for name, value in linked_cols.items()
            }
        )
        .drop("link")
    )


def with_tails(
    segments: DataFrame, lower_nodes: DataFrame, turns_per_piece: int
) -> DataFrame:
    """Compute segment tails from the nodes below the first split, attributing each node to its smallest member."""
    node_stats = lower_nodes.select(
        "conv_id",
        _depth_to_band(F.col("depth"), turns_per_piece).alias("band"),
        F.greatest(F.col("n_children") - 1, F.lit(0)).alias("tail_forks"),
        ((F.col("n_convs") - 1) * F.col("n_tokens")).alias("tail_saved"),
    )
    sums = [or_zero(F.sum(name)).alias(name) for name in _TAIL_COLUMNS]
    segment_totals = (
        node_stats.unionByName(segments.select(node_stats.columns))
        .groupBy(*_SEGMENT_KEY)
        .agg(*sums)
    )
    return segments.drop(*_TAIL_COLUMNS).join(
        _exclusive_prefix_sums(segment_totals, -F.col("band")), _SEGMENT_KEY
    )


def _digest(value: Column) -> Column:
    return F.unhex(F.sha2(value, 256).substr(1, 2 * DIGEST_BYTES))


def _depth_to_band(depth: Column, turns_per_piece: int) -> Column:
    return truncated_quotient(depth - 1, turns_per_piece)


def _collect_segments(steps: DataFrame) -> DataFrame:
    grouped = steps.groupBy(*_SEGMENT_KEY).agg(
        F.sort_array(F.collect_list("step")).alias("steps")
    )
    path = F.unhex(
        F.array_join(F.transform("steps.digest", lambda digest: F.hex(digest)), "")
    )
    tail_cols = [F.lit(0).cast("bigint").alias(name) for name in _TAIL_COLUMNS]
    return grouped.select(
        *_SEGMENT_KEY,
        path.alias("path"),
        F.col("steps.size").alias("sizes"),
        *tail_cols,
    )


def _compute_segment_links(segments: DataFrame, turns_per_piece: int) -> DataFrame:
    """Compute each ``link``. Segments are hashed with their band and summed, which parallelizes, unlike a hash chain."""
    turn_digests = F.hex(F.col("path").substr(1, turns_per_piece * DIGEST_BYTES))
    hashed = segments.select(
        *_SEGMENT_KEY, F.sha2(F.concat_ws(":", "band", turn_digests), 256).alias("hash")
    )
    high, low = (
        F.conv(F.col("hash").substr(start, 16), 16, 10).cast("decimal(20,0)")
        for start in (1, 17)
    )
    hash_sums = _exclusive_prefix_sums(
        hashed.select(*_SEGMENT_KEY, high.alias("high"), low.alias("low")),
        F.col("band"),
    )
    return hash_sums.select(
        *_SEGMENT_KEY, _digest(F.concat_ws(":", "band", "high", "low")).alias("link")
    )


def _exclusive_prefix_sums(df: DataFrame, sort_key: Column) -> DataFrame:
    """Replace each value column with its sum over the conversation's segments that have a lower ``sort_key``."""
    cols = df.drop(*_SEGMENT_KEY).columns
    ordered = order_groups(
        stage(df.withColumn("place", sort_key)), ["conv_id"], ["place"]
    )
    for name in cols:
        ordered = ordered.with_running_total(f"{name}_so_far", F.col(name))
    return ordered.rows.select(
        *_SEGMENT_KEY,
        *[(F.col(f"{name}_so_far") - F.col(name)).alias(name) for name in cols],
    )
