"""Language identification tests. Each synthetic language is generated from its own small set of syllables."""

import itertools
import random
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, edge_case_documents, sample_rows
from tests.support import collect_sorted, sample_dir
from tillworks.llm import queries, recipes
from tillworks.llm.language_id import (
    fit_languages,
    identify_languages,
    split_by_language,
)
from tillworks.llm.scripts import SCRIPTS, split_words
from tillworks.llm.viterbi import decode_labels

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES = {
    "north": "ka ri ten sko va an",
    "south": "mé lou an ré qui ta",
    "east": "ко ва ни ст ра",
    "isle": "の た 山 川 し",
}


def generate_language_text(language, n_words, seed=0):
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    languages = [*SYLLABLES, "north"] * 10
    rows = [
        (n, generate_language_text(lang, 80, n), lang)
        for n, lang in enumerate(languages)
    ]
    rows += [
        (100, generate_language_text("east", 80), None),
        (101, None, "silent"),
        (102, "12 + 3", "numeric"),
        (None, "ka", "north"),
    ]
    return fit_languages(documents(spark, rows, LABELLED_SCHEMA))


def reference_viterbi(scores, penalty):
    totals = [scores[0]]
    for row in scores[1:]:
        totals.append(
            [
                max(total, max(totals[-1]) - penalty) + score
                for total, score in zip(totals[-1], row)
            ]
        )
    labels = [totals[-1].index(max(totals[-1]))]
    for row in totals[-2::-1]:
        labels.append(
            labels[-1] if row[labels[-1]] >= max(row) - penalty else row.index(max(row))
        )
    return labels[::-1]


@pytest.mark.parametrize("penalty", [0, 4, 30, 100_000])
def test_vectorized_viterbi_matches_reference(penalty):
    rng = np.random.default_rng(penalty)
    score_matrices = [
        rng.integers(-6, 1, (length, 3), np.int32)
        for length in (1, 255, 256, 2, 5000, 1, 700, 3000)
    ]
    sequence_ids = np.repeat(
        np.arange(len(score_matrices)), [len(scores) for scores in score_matrices]
    )
    expected = [
        label
        for scores in score_matrices
        for label in reference_viterbi(scores.tolist(), penalty)
    ]
    assert (
        decode_labels(np.concatenate(score_matrices), sequence_ids, penalty).tolist()
        == expected
    )


def test_viterbi_finds_optimal_label_sequence():
    def score_path(labels):
        return scores[range(6), labels].sum() - 3 * np.count_nonzero(np.diff(labels))

    for seed in range(20):
        scores = np.random.default_rng(seed).integers(-5, 1, (6, 3), np.int32)
        best_score = max(
            score_path(list(labels)) for labels in itertools.product(range(3), repeat=6)
        )
        assert score_path(decode_labels(scores, np.zeros(6), 3)) == best_score


def test_split_words_breaks_on_script_change_and_keeps_combining_marks():
    texts = ["\u0301Ce\u0301a,𝒳да", "", "42", "हिन्दी 山の"]
    words = split_words(pa.array(texts))
    actual = [
        (texts[text_index][start:end], SCRIPTS[script])
        for text_index, start, end, script in zip(*words[:4])
    ]
    assert actual[:3] == [("Ce\u0301a", "Latin"), ("𝒳", "Other"), ("да", "Cyrillic")]
    assert actual[3:] == [("हिन्दी", "Devanagari"), ("山", "Han"), ("の", "Kana")]


def test_identifies_language_spans_in_multilingual_text(spark, model):
    segments = [("north", 40), ("south", 15), ("east", 1), ("south", 12), ("isle", 3)]
    passages = [
        generate_language_text(lang, n_words, 900 + i)
        for i, (lang, n_words) in enumerate(segments)
    ]
    text = "😀 " + ". ".join(passages).upper() + "!"
    (row,) = identify_languages(documents(spark, [(1, text)]), model).collect()
    assert [(lang, text[start:end].lower()) for start, end, lang in row["spans"]] == [
        (lang, passage) for (lang, _), passage in zip(segments, passages)
    ]
    expected_score = sum(map(str.isalpha, passages[0])) / sum(map(str.isalpha, text))
    assert (row["lang_pred"], row["score"]) == ("north", pytest.approx(expected_score))


def test_switch_penalty_prevents_split_on_single_foreign_word(spark, model):
    docs = documents(spark, [(1, "kari skova tenka mélouqui vaten kasko")])
    assert len(identify_languages(docs, model).first()["spans"]) == 1
    assert len(identify_languages(docs, model, switch_penalty=1).first()["spans"]) == 3


def test_labels_every_edge_case_row(spark, model):
    assert set(model.languages) == set(SYLLABLES) and model.languages[0] == "north"
    rows = [
        *edge_case_documents(),
        (20, "3.14 + \u0301😀"),
        (21, "αβγ"),
        (22, generate_language_text("north", 99_000) + " кова"),
    ]
    predictions = identify_languages(documents(spark, rows), model).collect()
    by_id = {row["doc_id"]: row for row in predictions}
    assert len(predictions) == len(rows) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert {
        row["doc_id"]: row[1:]
        for row in predictions
        if row["lang_pred"] not in SYLLABLES
    } == dict.fromkeys((4, 5, 6, 20), ("und", 0, []))
    assert (by_id[21]["lang_pred"], by_id[21]["score"]) == ("north", 0.25)
    assert [span["lang"] for span in by_id[22]["spans"]] == ["north", "east"]


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert collect_sorted(identify_languages(documents(spark, []), model)) == []
    empty_model = fit_languages(documents(spark, [], LABELLED_SCHEMA))
    assert collect_sorted(
        identify_languages(documents(spark, [(1, "kari")]), empty_model)
    ) == [(1, "und", 0, [])]


def test_learns_rare_language_with_small_sample_size(spark):
    rows = [
        (n, generate_language_text("north", 30, n), "north") for n in range(300)
    ] + [(300, generate_language_text("south", 30), "south")]
    small_model = fit_languages(
        documents(spark, rows, LABELLED_SCHEMA), docs_per_language=2
    )
    unseen_docs = documents(
        spark,
        [
            (1, generate_language_text("north", 9, -1)),
            (2, generate_language_text("south", 9, -2)),
        ],
    )
    assert collect_sorted(
        identify_languages(unseen_docs, small_model), "doc_id", "lang_pred"
    ) == [(1, "north"), (2, "south")]


def test_held_out_documents_are_classified_but_excluded_from_training(spark, data_dir):
    docs = recipes.read_table(spark, sample_dir("sf0.1"), "documents")
    masked_lang = F.when(recipes.is_held_out(F.col("doc_id")), "hidden").otherwise(
        F.col("lang")
    )
    docs.withColumn("lang", masked_lang).write.parquet(f"{data_dir}/documents.parquet")
    true_labels = dict(sample_rows("documents", "doc_id", "lang", scale="sf0.1"))
    predictions = queries.document_languages(spark, data_dir).collect()
    assert len(predictions) == len(true_labels) and all(
        row["lang_pred"] != "hidden" for row in predictions
    )
    assert (
        mean(
            row["lang_pred"] == true_labels[row["doc_id"]]
            for row in predictions
            if row["held_out"] and row["spans"]
        )
        > 0.98
    )


def test_splits_multilingual_text_at_language_boundaries(spark, model):
    templates = {"north": '1. {}: "', "east": '{}" 😀 ', "south": "{}."}
    segments = [
        (language, template.format(generate_language_text(language, 30)))
        for language, template in templates.items()
    ]
    passages = split_by_language(
        documents(spark, [(1, "".join(text for _, text in segments))]), model
    )
    assert collect_sorted(passages) == [
        (1, i, *segment) for i, segment in enumerate(segments)
    ]


def test_passages_concatenate_to_original_text(spark, model):
    alternating_text = (
        f"{generate_language_text('east', 20)} {generate_language_text('isle', 20)} "
        * 2000
    )
    texts = [text for _, text in edge_case_documents()] + [
        alternating_text,
        None,
        "1 + 1",
    ]
    passages = collect_sorted(
        split_by_language(documents(spark, list(enumerate(texts))), model)
    )
    passages_by_doc = [
        list(group)
        for _, group in itertools.groupby(passages, key=lambda passage: passage[0])
    ]
    assert ["".join(passage[-1] for passage in group) for group in passages_by_doc] == [
        text or "" for text in texts
    ]
    assert len(passages_by_doc[-3]) == 4000 and [
        group[0][2] for group in passages_by_doc[-2:]
    ] == ["und", "und"]
    assert collect_sorted(split_by_language(documents(spark, []), model)) == []
