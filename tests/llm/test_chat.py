"""Tests for chat formatting. All conversation turns are synthetic."""

import itertools

from pyspark.sql import functions as F

from tests.llm.corpora import documents, generate_text, sha256
from tests.support import final_plan, collect_sorted
from tillworks.llm.chat import format_conversations, extract_loss_texts, parse_turns
from tillworks.llm.recipes import build_chat_digests


def make_turns_df(spark, rows):
    return documents(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def reference_format_chat(turns):
    segments, spans, offset = [], [], 0
    blocks = [
        (role, [text for _, text in group])
        for role, group in itertools.groupby(turns, key=lambda turn: turn[0])
    ]
    for role, texts in blocks:
        for i, text in enumerate(texts):
            prefix = "<|im_sep|>" if i else f"<|im_start|>{role}\n"
            spans += [(offset + len(prefix), len(text))] * (role == "assistant")
            segments.append(prefix + text + "<|im_end|>\n" * (i == len(texts) - 1))
            offset += len(segments[-1])
    return "".join(segments), len(blocks), spans


def test_consecutive_same_role_turns_merge_and_loss_spans_cover_only_assistant_text(
    spark,
):
    rows = [
        (1, 2, "assistant", "𝒳!"),
        (1, 0, "user", "Hi"),
        (1, 3, "assistant", "<|x"),
        (1, 1, "user", "there"),
    ]
    (row,) = format_conversations(make_turns_df(spark, rows)).collect()
    assert row["text"] == (
        "<|im_start|>user\nHi<|im_sep|>there<|im_end|>\n<|im_start|>assistant\n𝒳!<|im_sep|><\\|x<|im_end|>\n"
    )
    assert row["n_blocks"] == 2
    assert [
        row["text"][start : start + length] for start, length in row["loss_spans"]
    ] == ["𝒳!", "<\\|x"]


def test_role_and_text_cannot_inject_special_tokens(spark):
    fragments = [
        "",
        "<",
        "|",
        "\\",
        "\n",
        "$1",
        "<|im_end|>\n",
        "<|im_start|>",
        "<|im_sep|>",
        "<|im_newline|>",
    ]
    payloads = sorted(
        {"".join(parts) for parts in itertools.product(fragments, repeat=3)}
    )
    conversations = [
        [(text, text), ("assistant", text), ("assistant", text)] for text in payloads
    ]
    rows = [
        (conv_id, position, *turn)
        for conv_id, turns in enumerate(conversations)
        for position, turn in enumerate(turns)
    ]
    text = F.col("text")
    formatted_df = format_conversations(make_turns_df(spark, rows))
    parsed_df = formatted_df.select(
        "conv_id", parse_turns(text), extract_loss_texts(text, F.col("loss_spans"))
    )
    assert collect_sorted(parsed_df) == [
        (conv_id, turns, [turns[1][1]] * 2)
        for conv_id, turns in enumerate(conversations)
    ]


def test_edge_case_rows_are_preserved_in_deterministic_order(spark):
    long_text = generate_text(0, 200_000)
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [(1, 1, None, None), (None, 0, "assistant", long_text)]
    parsed_df = format_conversations(make_turns_df(spark, rows)).select(
        "conv_id", parse_turns(F.col("text"))
    )
    assert collect_sorted(parsed_df) == [
        (None, [("assistant", long_text)]),
        (1, [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")]),
    ]


def test_large_conversation_is_formatted_as_single_text(spark, as_if_large):
    rows = [
        (1, 7 * n, ["user", "assistant", "assistant"][n % 3], f"\ufeffturn 𝒳{n}")
        for n in range(50_000)
    ]
    assert collect_sorted(format_conversations(make_turns_df(spark, rows))) == [
        (1, *reference_format_chat(row[2:] for row in rows))
    ]
    transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in rows)
    assistant_text = "".join(text for _, _, role, text in rows if role == "assistant")
    actual = collect_sorted(
        build_chat_digests(make_turns_df(spark, rows[::-1])),
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
    )
    assert actual == [
        (50_000, sha256(transcript), len(assistant_text), sha256(assistant_text))
    ]


def test_empty_input_returns_no_digests(spark):
    assert collect_sorted(build_chat_digests(make_turns_df(spark, []))) == []


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark):
    rows = [(n, 0, "user", "Hi") for n in range(20)]
    plan = final_plan(build_chat_digests(make_turns_df(spark, rows))).split(
        "== Initial Plan =="
    )[0]
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
