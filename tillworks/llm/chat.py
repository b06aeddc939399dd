"""Chat formatting with loss masks, using only native Spark expressions.

Consecutive turns with the same role form a block::

    <|im_start|>assistant
    first turn<|im_sep|>second turn<|im_end|>

Every special token begins with ``<|``. In roles and texts, a ``<`` and a ``|`` separated by zero or more
backslashes are escaped with an extra backslash. This prevents special token injection, leaves all other text
unchanged, and lets parsing recover the original turns exactly.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.texts import or_empty

BLOCK_START = "<|im_start|>"
TURN_SEPARATOR = "<|im_sep|>"
BLOCK_END = "<|im_end|>\n"
# Encodes a newline inside a role, since a literal newline terminates the role.
ROLE_NEWLINE = "<|im_newline|>"


def format_conversations(
    turns: DataFrame, *, loss_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Render the rows (``conv_id``, ``turn``, ``role``, ``text``) as one training text per conversation.

    Returns ``conv_id``, ``text``, ``n_blocks`` and ``loss_spans``: the zero-based ``start`` and the ``length``, in
    code points, of each text whose role is in ``loss_roles``. Runtime is linear in conversation length, but the
    rendered text is a single value, and a task needs about four times its size in memory.

    A null role or text is treated as empty. A null ``turn`` sorts last, and ties are broken by role and then text.
    Duplicate rows are kept, and rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input returns an empty result.
    """
    role = F.col("role")
    text = F.col("text")
    is_block_start = F.col("opens_block")
    header = F.concat(
        F.lit(BLOCK_START),
        F.replace(escape(role), F.lit("\n"), F.lit(ROLE_NEWLINE)),
        F.lit("\n"),
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), role, text
    )
    normalized = turns.select(
        "conv_id",
        "turn",
        or_empty("role").alias("role"),
        or_empty("text").alias("text"),
    )
    with_block_starts = normalized.select(
        "conv_id",
        role,
        escape(text).alias("escaped"),
        F.row_number().over(turn_window).alias("place"),
        (~role.eqNullSafe(F.lag(role).over(turn_window))).alias("opens_block"),
    )

    running_window = (
        Window.partitionBy("conv_id")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    length = F.length("escaped")
    prefix_length = F.when(is_block_start, len(BLOCK_END) + F.length(header)).otherwise(
        len(TURN_SEPARATOR)
    )
    start = (
        F.sum(prefix_length + length).over(running_window) - len(BLOCK_END) - length
    ).cast("int")
    span = F.when(
        role.isin(list(loss_roles)),
        F.struct(start.alias("start"), length.alias("length")),
    )
    with_spans = with_block_starts.withColumns(
        {"block": F.count_if(is_block_start).over(running_window), "span": span}
    )

    block_turns = with_spans.groupBy("conv_id", "block", role).agg(
        _collect_sorted("place", "escaped", "span").alias("turns")
    )
    block_text = F.concat(
        header, F.array_join("turns.escaped", TURN_SEPARATOR), F.lit(BLOCK_END)
    ).alias("text")
    blocks = _collect_sorted(
        "block", block_text, F.array_compact("turns.span").alias("spans")
    ).alias("blocks")
    return (
        block_turns.groupBy("conv_id")
        .agg(blocks)
        .select(
            "conv_id",
            F.array_join("blocks.text", "").alias("text"),
            F.size("blocks").alias("n_blocks"),
            F.flatten("blocks.spans").alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into an array of (``role``, ``text``) structs."""

    def parse_block(role_and_body: Column) -> Column:
        header = F.substr(role_and_body[0], F.lit(len(BLOCK_START) + 1))
        role = unescape(F.replace(header, F.lit(ROLE_NEWLINE), F.lit("\n")))
        texts = F.split(role_and_body[1], re.escape(TURN_SEPARATOR))
        return F.transform(
            texts,
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    blocks = F.array_remove(F.split(formatted, re.escape(BLOCK_END)), "")
    return F.flatten(
        F.transform(
            F.transform(blocks, lambda block: F.split(block, "\n", 2)), parse_block
        )
    )


def extract_loss_texts(formatted: Column, spans: Column) -> Column:
    """Return an array with the unescaped text of each loss span."""

    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = F.substr(utf32, 4 * span["start"] + 1, 4 * span["length"])
        return unescape(
            F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")
        )

    # UTF-32 uses four bytes per code point, so a span can be located without scanning from the start of the text.
    encoded = F.array(F.encode(formatted, "UTF-32"))
    return F.transform(
        encoded,
        lambda utf32: F.transform(spans, lambda span: extract_span(utf32, span)),
    )[0]


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def _collect_sorted(*fields: Column | str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*fields)))
