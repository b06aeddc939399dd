"""Spelling normalization tests. The misspellings are intentional test data."""

import re

import pytest

from tests.llm.corpora import (
    documents,
    lower_ascii,
    edge_case_documents,
    sample_rows,
    spelling_groups,
)
from tests.support import (
    LARGE_SCALE_CONF,
    make_df,
    sort_rows,
    collect_sorted,
    sample_dir,
    settings,
)
from tillworks.llm import queries
from tillworks.llm.respelling import normalize_spelling

GROUPS_SCHEMA = "word string, root string"
ROOTS = {
    "receeve": "receive",
    "receive": "receive",
    "cafée": "café",
    "adress": "address",
}
WORD = re.compile("[A-Za-zÀ-ÿ]+")


def reference_respell(text, roots):
    def normalize_word(match):
        word = match[0]
        if (root := roots.get(lower_ascii(word))) in (None, lower_ascii(word)):
            return word
        upper_root = re.sub("[a-z]", lambda letter: letter[0].upper(), root)
        if re.search("[A-Z]", word) and word == word.upper():
            return upper_root
        return upper_root[0] + root[1:] if re.match("[A-Z]", word) else root

    return text and WORD.sub(normalize_word, text)


def test_replaces_only_whole_words_and_preserves_case(spark):
    docs = documents(spark, [(1, "Adress:\n𝒳 RECEEVE, receive adresses;cafée")])
    result = normalize_spelling(docs, make_df(spark, GROUPS_SCHEMA, ROOTS.items()))
    assert result.columns == [*docs.columns, "n_respelled"]
    assert collect_sorted(result, "text", "n_respelled") == [
        ("Address:\n𝒳 RECEIVE, receive adresses;café", 3)
    ]


@pytest.mark.parametrize("changed", [{}, LARGE_SCALE_CONF])
def test_edge_cases_and_long_texts_match_reference(spark, changed):
    rows = [
        *edge_case_documents(),
        (None, "adress"),
        (None, "adress"),
        (7, "an adress"),
        (7, "a receeve " * 100_000),
    ]
    docs = documents(
        spark,
        [(*row, "mine") for row in rows],
        "doc_id bigint, text string, fixes string",
    )
    with settings(spark, changed):
        actual = collect_sorted(
            normalize_spelling(docs, make_df(spark, GROUPS_SCHEMA, ROOTS.items())),
            "doc_id",
            "text",
            "fixes",
        )
    assert actual == sort_rows(
        (doc_id, reference_respell(text, ROOTS), "mine") for doc_id, text in rows
    )


def test_is_noop_for_empty_groups_or_documents(spark):
    result = normalize_spelling(
        documents(spark, [(1, "adress")]), make_df(spark, GROUPS_SCHEMA, [])
    )
    assert collect_sorted(result, "text", "n_respelled") == [("adress", 0)]
    assert (
        collect_sorted(
            normalize_spelling(
                documents(spark, []), make_df(spark, GROUPS_SCHEMA, ROOTS.items())
            )
        )
        == []
    )


def test_normalized_sample_documents_match_brute_force(spark):
    rows = sample_rows("documents", "doc_id", "text", scale="sf0.001")
    words = [word for _, text in rows for word in WORD.findall(lower_ascii(text))]
    roots = {word: root for word, _, root, *_ in spelling_groups(words, 7, 2, 10)}
    actual = collect_sorted(
        queries.normalize_document_spelling(spark, sample_dir("sf0.001")),
        "doc_id",
        "text",
    )
    assert actual == sort_rows(
        (doc_id, reference_respell(text, roots)) for doc_id, text in rows
    )
