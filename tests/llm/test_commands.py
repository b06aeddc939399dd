"""Tests for the LLM CLI commands. The source file and conversation turn used as input are synthetic."""

from tests.support import make_df, collect_sorted
from tillworks import cli
from tillworks.llm import queries


def test_entry_points_run_from_cli(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    files_df = make_df(
        spark,
        "doc_id bigint, path string, text string",
        [(1, "a.py", "# SPDX-License-Identifier: MIT")],
    )
    files_df.write.parquet(f"{data_dir}/files.parquet")
    turns_df = make_df(
        spark,
        "conv_id bigint, turn bigint, role string, text string",
        [(1, 0, "user", "Hi")],
    )
    turns_df.write.parquet(f"{data_dir}/conversations.parquet")

    def run_and_collect(command, column):
        cli.main(
            [command, data_dir, "--output", str(tmp_path / command)],
            cli.discover_commands(queries),
        )
        return collect_sorted(spark.read.parquet(str(tmp_path / command)), column)

    assert run_and_collect("file_licenses", "license") == [("MIT",)]
    assert run_and_collect("chat_texts", "text") == [
        ("<|im_start|>user\nHi<|im_end|>\n",)
    ]
