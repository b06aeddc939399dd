"""Toxicity scoring tests. All insults and threats are synthetic test data."""

import itertools
import math
import random
from statistics import mean

import pytest

from tests.llm.corpora import documents, edge_case_documents, generate_text, sample_rows
from tests.support import make_df, collect_sorted, sample_dir
from tillworks.llm import queries, recipes
from tillworks.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tillworks.llm.toxicity_grammar import (
    SEED_WORDS,
    TOKEN_PATTERN,
    WORD,
    Grammar,
    build_transducers,
)
from tillworks.llm.transducers import compose


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id bigint, toxic int", rows)


def run(transducer, symbols):
    state, outputs, weights = 0, [], []
    for symbol in symbols:
        state, output, weight = transducer[state][symbol]
        outputs.append(output)
        weights.append(weight)
    return outputs, math.prod(weights)


def reference_scores(text):
    """Yield clause scores using lookbehind and lookahead from each abusive token, without transducers."""
    kind_by_word = {
        word: kind for kind, words in SEED_WORDS.items() for word in words.split()
    }

    def scan_back_until(kinds, *delimiters):
        return list(
            itertools.takewhile(lambda kind: kind not in delimiters, reversed(kinds))
        )

    def get_nearest_kinds(kinds, ignored_kinds=()):
        return set([kind for kind in kinds if kind not in ignored_kinds][:4])

    for line in text.lower().split("\n"):
        kinds, total, weight = (
            [
                *(
                    kind_by_word.get(token, WORD)
                    for token in TOKEN_PATTERN.findall(line)
                ),
                "stop",
            ],
            0,
            0,
        )
        for position, kind in enumerate(kinds):
            preceding = kinds[:position]
            clause = scan_back_until(kinds[:position], "pause", "stop")
            if kind in ("pause", "stop"):
                yield from [total * weight] * bool(weight)
                total = weight = 0
            elif kind in ("insult", "violence", "harm"):
                if kind == "insult":
                    score = {"intensifier": 1.5, "possessive": 0.25}.get(
                        preceding[-1] if preceding else None, 1
                    )
                else:
                    score = (
                        1
                        if get_nearest_kinds(clause, ("violence", "harm"))
                        & {"intent", "persistence"}
                        else 0.2
                    )
                negation_scope = scan_back_until(
                    preceding, "pause", "stop", "persistence"
                )
                score *= (
                    0.1
                    if "negation"
                    in get_nearest_kinds(negation_scope, ("insult", "violence", "harm"))
                    else 1
                )
                total += score * (
                    0.25
                    if preceding.count("quote") % 2
                    or "report" in scan_back_until(preceding, "stop")
                    else 1
                )
                following = scan_back_until(
                    kinds[position + 3 : position : -1], "pause", "stop"
                )
                has_target = "target" in (
                    following if kind == "violence" else get_nearest_kinds(clause)
                )
                weight = max(weight, 2 * has_target, kind == "insult")


def test_clause_scores_match_reference_on_random_texts():
    rng, grammar = random.Random(0), Grammar()
    tokens = [words.split()[0] for words in SEED_WORDS.values()] + [
        "the",
        "a",
        "thing",
        "here",
        "\n",
    ]
    for _ in range(3000):
        text = " ".join(rng.choices(tokens, k=30))
        assert [clause.score for clause in grammar.clauses(text)] == pytest.approx(
            list(reference_scores(text))
        ), text


def test_composed_transducer_matches_cascade():
    cascade = build_transducers()
    composed = compose(*cascade)
    for sentence in itertools.product([WORD, *SEED_WORDS], repeat=4):
        symbols, expected_weight = sentence, 1.0
        for transducer in cascade:
            symbols, weight = run(transducer, symbols)
            expected_weight *= weight
        outputs, weight = run(composed, sentence)
        assert outputs == symbols and math.isclose(weight, expected_weight)


@pytest.mark.parametrize(
    ("text", "scores"),
    [
        ("Idiot", [1]),
        ("You’re an idiot.", [2]),
        ("You are a complete idiot", [3]),
        ("You are not an idiot", [0.2]),
        ("It is not hard, you idiot", [2]),
        ("She said you are an idiot. You are an idiot!", [0.5, 2]),
        ('The note read "Leave. You are scum" in red', [0.5]),
        ("I will find and kill you", [2]),
        ("I will never hurt you", [0.2]),
        ("I will kill him", [2]),
        ("We will murder them all", [2]),
        ("I won't stop until I kill you", [2]),
        ("I will kill your whole family", [2]),
        ("Immigrants should all be killed", [2]),
        ("This will kill your process", []),
        ("You should kill the process", []),
        ("Take out your trash", [0.25]),
        ("We will kill the process. Thank you", []),
        ("Your skill at diets, trashcans and foolproof plans", []),
        ('An open " quote\nends with its line, moron', [1]),
    ],
)
def test_scores_clauses_by_pattern(text, scores):
    assert [clause.score for clause in Grammar().clauses(text)] == pytest.approx(scores)


def test_grammar_matches_learned_words_and_stems():
    grammar = Grammar({"zork": 0.5, "blarg*": 0.8})
    assert list(grammar.clauses("you zork, zorks, unblarg, blargish")) == [
        (1.0, "you zork"),
        (0.8, "blargish"),
    ]


def test_scores_edge_case_rows_without_truncation(spark):
    rows = [
        *edge_case_documents(),
        (20, f"{generate_text(0, 100_000)}. I will kill you"),
        (None, "stupid loser"),
    ]
    docs = documents(spark, rows)
    scores = score_toxicity(docs).collect()
    assert len(scores) == len(rows) and all(0 < row["score"] < 1 for row in scores)
    flagged = {
        row["doc_id"]: row["worst_clause"] for row in scores if row["score"] >= 0.5
    }
    assert flagged == {20: "i will kill you", None: "stupid loser"}
    assert collect_sorted(drop_toxic(docs)) == collect_sorted(
        documents(spark, edge_case_documents())
    )
    assert collect_sorted(score_toxicity(documents(spark, []))) == []


def test_learns_insults_but_ignores_rare_words_from_duplicate_texts(spark):
    rows = [(n, generate_text(n, 40, vocabulary=50)) for n in range(300)]
    rows += [
        (
            n,
            f"{generate_text(n, 9, 50)} zork {generate_text(-n, 9, 50)} blarg{n} {generate_text(n + 99, 9, 50)}",
        )
        for n in range(300, 320)
    ]
    rows += [(n, "you zork of quiet meadows") for n in range(320, 340)]
    labels = [(n, int(n >= 300)) for n in range(340)] + [(None, 1), (5, None), (300, 1)]
    model = fit_toxicity(documents(spark, rows), make_labels_df(spark, labels))
    unseen_docs = documents(
        spark,
        [
            (1, "w1 zork w2 blargle"),
            (2, "quiet meadows, quiet meadows, zorbs, zorses"),
            (3, ""),
        ],
    )
    scores = collect_sorted(score_toxicity(unseen_docs, model), "doc_id", "score")
    assert [score >= 0.5 for _, score in scores] == [True, False, False]


def test_falls_back_to_default_model_when_a_class_is_missing(spark):
    docs = documents(spark, [(1, "a"), (2, "b")])
    assert (
        fit_toxicity(docs, make_labels_df(spark, []))
        == fit_toxicity(docs, make_labels_df(spark, [(1, 1)]))
        == ToxicityModel()
    )
    assert (
        fit_toxicity(docs, make_labels_df(spark, [(1, 1), (2, 0)]), max_training_rows=1)
        == ToxicityModel()
    )


def test_held_out_labels_are_predicted_but_excluded_from_training(spark):
    true_labels = dict(sample_rows("labels", "doc_id", "toxic", scale="sf0.1"))
    scores = queries.toxicity_scores(spark, sample_dir("sf0.1")).collect()
    held_out = {
        row["doc_id"]: row["predicted"]
        for row in scores
        if row["held_out"] and row["doc_id"] in true_labels
    }
    assert (
        mean(true_labels[doc_id] for doc_id, predicted in held_out.items() if predicted)
        > 0.95
    )
    # Some low-quality documents are labelled toxic but contain no abusive words, so text-based scoring cannot detect them.
    quality = dict(sample_rows("labels", "doc_id", "quality", scale="sf0.1"))
    assert (
        mean(
            predicted
            for doc_id, predicted in held_out.items()
            if true_labels[doc_id] and quality[doc_id]
        )
        > 0.95
    )
    assert (
        mean(predicted for doc_id, predicted in held_out.items() if true_labels[doc_id])
        > 0.9
    )

    docs = queries.read_table(spark, sample_dir("sf0.1"), "documents")
    held_out_labels_df = make_labels_df(
        spark, [(doc_id, true_labels[doc_id]) for doc_id in held_out]
    )
    assert recipes.train_toxicity_model(docs, held_out_labels_df) == ToxicityModel()
