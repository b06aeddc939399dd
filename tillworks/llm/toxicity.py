"""Score documents for toxicity with the pattern grammar, and fit its lexicon and calibration to labels."""

from __future__ import annotations

import dataclasses
import itertools
import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.batches import mark_group_starts, iter_chunks
from tillworks.llm.texts import to_valid_utf8, text_key, anti_join_keys
from tillworks.llm.toxicity_grammar import (
    STEM_WILDCARD,
    TOKEN_PATTERN,
    Grammar,
    fold_case,
)
from tillworks.plans.staging import stage

_EVIDENCE_SCHEMA = "total double, n_clauses bigint, worst_clause string, n_chars bigint"
_STEM_LENGTHS = range(3, 9)
# Priors: one entry in a thousand is an insult. An unambiguous insult makes its text toxic 90% of the time,
# and one that also has a harmless meaning does so 50% of the time.
_INSULT_ODDS, _INSULT_STRENGTHS = 1e-3, (0.9, 0.5)
# With this many distinct neighbours on each side, a word's count is not an artifact of duplicate texts.
_MANY_NEIGHBOURS = 32
# Without labels, a text is toxic at a total of 1.5 or more: two untargeted insults, or one targeted attack.
_DEFAULT_SCALE = (-5 * math.log1p(1.5), 5.0, 0.0)
_TYPICAL_CHARS = 1000


@dataclasses.dataclass(frozen=True)
class ToxicityModel:
    """Learned ``insults`` and logistic coefficients (``scale``): a bias and weights for clause total and length."""

    insults: Mapping[str, float] = dataclasses.field(default_factory=dict)
    scale: tuple[float, float, float] = _DEFAULT_SCALE


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Score each document from 0 to 1, based only on its full text.

    Returns ``doc_id``, ``score``, the number of matched clauses ``n_clauses`` and the ``worst_clause``.
    Null text is treated as empty, and a text with no match scores near 0 with a null ``worst_clause``. Rows are
    scored independently, so null and duplicate ids pass through. Other columns are ignored, and empty input
    gives an empty result. A very long text needs about ten times its size in task memory.
    """
    evidence_df = docs.select(
        "doc_id", _extract_evidence(docs["text"], model.insults).alias("evidence")
    )
    score = _score_evidence(evidence_df["evidence"], model).alias("score")
    return evidence_df.select(
        "doc_id", score, "evidence.n_clauses", "evidence.worst_clause"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel = ToxicityModel(), threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    toxic_docs = docs.where(
        _score_evidence(_extract_evidence(docs["text"], model.insults), model)
        >= threshold
    )
    return anti_join_keys(
        docs, toxic_docs.select("doc_id", text_key().alias("text_key"))
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 200_000
) -> ToxicityModel:
    """Learn additional insults and the logistic coefficients from ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    At most ``max_training_rows`` labelled documents are sampled by id hash, which bounds the data that is
    broadcast and collected. Labels with a null id or value are ignored, an id with conflicting labels is toxic,
    and rows are deduplicated before fitting the coefficients. Returns the default model if a class is missing.
    """
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels = stage(
        doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training_rows)
    )
    train_df = stage(
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    )
    toxic_rate = train_df.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
    if toxic_rate in (None, 0, 1):
        return ToxicityModel()

    insults = _learn_insults(train_df, toxic_rate)
    features = F.array(
        *_build_features(_extract_evidence(F.col("text"), insults)),
        F.col("toxic").cast("double"),
    )
    examples = train_df.select(
        "doc_id", text_key().alias("text_key"), features.alias("example")
    ).distinct()
    sample = (
        examples.orderBy("doc_id", "text_key")
        .limit(max_training_rows)
        .select("example")
        .toArrow()
    )
    matrix = (
        sample["example"].combine_chunks().flatten().to_numpy().reshape(len(sample), -1)
    )
    return ToxicityModel(insults, _fit_scale(matrix[:, :-1], matrix[:, -1]))


def _extract_evidence(text: Column, insults: Mapping[str, float]) -> Column:
    def match_clauses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        grammar = Grammar(insults)
        evidence_type = pa.struct(
            {
                "total": pa.float64(),
                "n_clauses": pa.int64(),
                "worst_clause": pa.string(),
                "n_chars": pa.int64(),
            }
        )

        def summarize(text: str) -> tuple:
            clauses = list(grammar.clauses(text))
            worst_clause = max(clauses).text if clauses else None
            return (
                sum(clause.score for clause in clauses),
                len(clauses),
                worst_clause,
                len(text),
            )

        for texts in batches:
            yield pa.array([summarize(text.as_py()) for text in texts], evidence_type)

    return F.arrow_udf(match_clauses, _EVIDENCE_SCHEMA)(to_valid_utf8(text))


def _build_features(evidence: Column) -> list[Column]:
    # Length only matters given a match, where it distinguishes an isolated word in a long text from short abuse.
    log_length = F.when(
        evidence["total"] > 0, F.log(evidence["n_chars"] / _TYPICAL_CHARS)
    ).otherwise(0.0)
    return [F.lit(1.0), F.log1p(evidence["total"]), log_length]


def _score_evidence(evidence: Column, model: ToxicityModel) -> Column:
    log_odds = sum(
        weight * feature
        for weight, feature in zip(model.scale, _build_features(evidence), strict=True)
    )
    return 1 / (1 + F.exp(-log_odds))


def _learn_insults(train_df: DataFrame, toxic_rate: float) -> dict[str, float]:
    """Return words and stems with a posterior insult probability above 0.5, weighted by posterior times strength.

    Duplicates of one toxic text would make all its rare words look like insults, so a word with few distinct
    neighbours in toxic texts has its toxic count capped at that number. Likewise, a stem's toxic count excludes the
    next letter that contributes most; otherwise "loser" and "losers" would cause "loses" to be flagged.
    """
    schema = "word string, toxic bigint, clean bigint, before bigint, after bigint"
    partial_counts = train_df.select(
        "toxic", to_valid_utf8("text").alias("text")
    ).mapInArrow(_count_words, schema)
    n_neighbours = F.least(
        *(F.bit_count(F.bit_or(side)) for side in ("before", "after"))
    )
    capped_count = F.least(
        F.sum("toxic"), F.when(n_neighbours < _MANY_NEIGHBOURS, n_neighbours)
    )
    word_counts = partial_counts.groupBy("word").agg(
        capped_count.alias("toxic"), F.sum("clean").alias("clean")
    )

    word = F.col("word")
    is_stem = F.col("entry").endswith(STEM_WILDCARD)

    def to_entry(entry: Column, next_letter: Column) -> Column:
        return F.struct(entry.alias("entry"), next_letter.alias("next_letter"))

    stems = [
        to_entry(
            F.concat(word.substr(1, n), F.lit(STEM_WILDCARD)), word.substr(n + 1, 1)
        )
        for n in _STEM_LENGTHS
    ]
    excluded_count = F.when(is_stem, F.max("toxic")).otherwise(0)
    entry_counts = (
        word_counts.where(word.rlike(r"^\p{L}"))
        .select("toxic", "clean", F.inline(F.array(to_entry(word, F.lit("")), *stems)))
        .where(~is_stem | (F.col("next_letter") != ""))
        .groupBy("entry", "next_letter")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .groupBy("entry")
        .agg(
            (F.sum("toxic") - excluded_count).alias("toxic"),
            F.sum("clean").alias("clean"),
        )
    )

    n_toxic, n_clean = F.col("toxic"), F.col("clean")
    likelihood_ratios = [
        F.exp(
            n_toxic * math.log(1 - strength + strength / toxic_rate)
            + n_clean * math.log(1 - strength)
        )
        for strength in _INSULT_STRENGTHS
    ]
    posterior = 1 - 1 / (
        1 + _INSULT_ODDS * sum(likelihood_ratios) / len(likelihood_ratios)
    )
    strength = (F.try_divide(n_toxic, n_toxic + n_clean) - toxic_rate) / (
        1 - toxic_rate
    )
    return dict(
        entry_counts.where(posterior > 0.5)
        .select("entry", posterior * strength)
        .collect()
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield, per chunk and word, toxic and clean document counts and 64-bit masks of its neighbours in toxic texts."""
    for chunk in iter_chunks(batches, "text"):
        # Pad with empty tokens so that neighbours never cross document boundaries.
        texts = [
            ["", *TOKEN_PATTERN.findall(fold_case(text)), ""]
            for text in chunk["text"].to_pylist()
        ]
        tokens = pa.array(
            itertools.chain.from_iterable(texts), pa.string()
        ).dictionary_encode()
        codes = tokens.indices.to_numpy()
        n_words = len(tokens.dictionary)
        text_indices = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)

        text_word_keys = np.sort(text_indices * n_words + codes)
        text_ids, word_ids = np.divmod(
            text_word_keys[mark_group_starts(text_word_keys)], n_words
        )
        columns = {
            "word": tokens.dictionary,
            "toxic": np.bincount(word_ids[is_toxic[text_ids]], minlength=n_words),
            "clean": np.bincount(word_ids[~is_toxic[text_ids]], minlength=n_words),
        }
        in_toxic = np.flatnonzero(columns["toxic"])
        bits = np.zeros(n_words, dtype=np.uint64)
        bits[in_toxic] = [
            1 << xxhash.xxh32_intdigest(w.encode()) % 64
            for w in tokens.dictionary.take(in_toxic).tolist()
        ]
        positions = np.flatnonzero(is_toxic[text_indices][1:-1]) + 1
        for side, shift in (("before", -1), ("after", 1)):
            neighbour_masks = np.zeros(n_words, dtype=np.uint64)
            np.bitwise_or.at(
                neighbour_masks, codes[positions], bits[codes[positions + shift]]
            )
            columns[side] = neighbour_masks.view(np.int64)
        yield pa.record_batch(columns)


def _fit_scale(
    features: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float, float]:
    """Fit a logistic regression by damped Newton steps, regularized towards the defaults in case labels are few."""
    prior, l2_penalty = np.array(_DEFAULT_SCALE), 1.0
    weights = prior.copy()
    for _ in range(200):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (probs - is_toxic) + l2_penalty * (weights - prior)
        hessian = (features.T * (probs * (1 - probs))) @ features + l2_penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / (1 + np.linalg.norm(step))
        if np.linalg.norm(step) < 1e-9:
            break
    return tuple(round(float(weight), 6) for weight in weights)
