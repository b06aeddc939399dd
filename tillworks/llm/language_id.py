"""Language identification for whole documents and for spans of mixed-language text.

A word's script restricts the candidates to languages that use that script. Naive Bayes over the word's character
n-grams scores the candidates, and Viterbi decoding finds the highest-scoring label sequence, with a penalty for each
language switch. So an isolated foreign word takes its sentence's language, while a quoted passage gets its own span.
"""

from __future__ import annotations

import dataclasses
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.batches import CHUNK_BYTES, mark_group_starts, iter_chunks
from tillworks.llm.scripts import SCRIPTS, Words, split_words
from tillworks.llm.texts import to_valid_utf8
from tillworks.llm.viterbi import decode_labels
from tillworks.sources.literals import create_literal_df

UNDETERMINED = "und"
MAX_LANGUAGES = 2048

_MAX_NGRAM_LENGTH = 4
# Maximum number of n-gram hash buckets per language and in total. This limits the model broadcast to 16 MiB.
_MAX_BUCKETS, _MAX_CELLS = 1 << 18, 1 << 23
# Fixed-point scale: scores are integers with this many units per nat (natural log unit).
_UNITS = 16
# Interpolation weight of the cross-language mean in each language's n-gram frequencies, to smooth unseen n-grams.
_SMOOTHING = 0.01
# Cap on a word's count per training document, so that repetitive text can't dominate a language.
_MAX_REPEATS = 32
# A language uses a script if more than this fraction of its words are written in it.
_MIN_SCRIPT_SHARE = 0.01
# Maximum evidence, in nats, that a single word's n-grams can contribute against a language.
_MAX_WORD_EVIDENCE = 6
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)

_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start int, end int, lang string>>"
_PASSAGE_SCHEMA = "passage bigint, lang string, text string"


@dataclasses.dataclass(frozen=True)
class LanguageModel:
    """Model parameters: ``languages``, most frequent first, each with a column in ``log_shares`` and ``uses_script``."""

    languages: Sequence[str]
    log_shares: np.ndarray
    uses_script: np.ndarray


def fit_languages(docs: DataFrame, docs_per_language: int = 1000) -> LanguageModel:
    """Train a language identification model on whole documents labelled by the ``lang`` column.

    Languages with more than ``docs_per_language`` documents are downsampled to about that many by a hash of
    ``doc_id``; rows with the same id, including null, are sampled together. Only counts per language and bucket are
    collected to the driver. Rows with no language or no letters are skipped, other columns are ignored, and empty
    input returns a model with no languages. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages.
    """
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2**53
    labelled = docs.where(F.col("lang").isNotNull()).select(
        to_valid_utf8("lang").alias("lang"), sample_key.alias("draw"), "text"
    )
    sample_threshold = F.greatest(
        F.min("draw"), docs_per_language / F.count("*")
    ).alias("last_draw")
    language_stats = (
        labelled.where(F.col("text").rlike(r"\p{L}"))
        .groupBy("lang")
        .agg(sample_threshold, F.count("*").alias("n"))
    )
    language_rows = (
        language_stats.orderBy(F.desc("n"), "lang").limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")

    n_buckets = min(_MAX_BUCKETS, _MAX_CELLS // max(len(language_rows), 1))
    threshold_rows = [
        (row["lang"], row["last_draw"], language_id)
        for language_id, row in enumerate(language_rows)
    ]
    thresholds = F.broadcast(
        create_literal_df(
            docs.sparkSession,
            threshold_rows,
            "lang string, last_draw double, language int",
        )
    )
    training_docs = labelled.join(thresholds, "lang").where(
        F.col("draw") <= F.col("last_draw")
    )
    partial_counts = training_docs.select(
        "language", to_valid_utf8("text").alias("text")
    ).mapInArrow(
        lambda batches: _count_features(batches, n_buckets),
        "language int, feature int, n bigint",
    )
    totals = (
        partial_counts.groupBy("language", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((n_buckets + len(SCRIPTS), len(language_rows)), np.float32)
    counts[totals["feature"].to_numpy(), totals["language"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    return _build_model(
        [row["lang"] for row in language_rows], *np.split(counts, [n_buckets])
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Predict each document's language using only its full text. ``switch_penalty`` is in nats.

    Returns ``doc_id``, ``lang_pred``, ``score`` and ``spans``. Each span has a ``lang`` and runs from the
    ``start`` of its first word to the ``end`` of its last, as zero-based code point offsets. The language with the
    most letters is predicted. Its score is its fraction of the letters times its posterior probability for them.

    A text that is null or has no letters is ``und`` with score 0 and no spans, as is every text if the model has
    no languages. A script that no language uses gives no evidence, and ties go to the more frequent language. Rows
    are labelled independently, so null and duplicate ids pass through. Other columns are ignored, and empty input
    returns an empty result. A very long text needs about 50 bytes of task memory per letter, plus 6 per language.
    """
    return _map_labelled(
        docs, model, switch_penalty, _build_prediction_batch, _RESULT_SCHEMA
    )


def split_by_language(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Split each text into monolingual passages: ``doc_id``, zero-based ``passage``, ``lang`` and ``text``.

    A text is split at the start of each span after the first, so concatenating its passages reproduces the text.
    A text with no spans, such as a null or empty one, is a single ``und`` passage. Other behavior matches
    ``identify_languages``.
    """
    return _map_labelled(
        docs, model, switch_penalty, _build_passage_batch, _PASSAGE_SCHEMA
    )


def score_words(words: Words, model: LanguageModel, penalty: int) -> np.ndarray:
    """Return each word's log-likelihood score per language, relative to its most likely language."""
    char_scores = np.zeros(
        (len(words.letters) + len(words.offsets) - 1, len(model.languages)), np.int16
    )
    for buckets in _hash_ngrams(words, len(model.log_shares)):
        char_scores += model.log_shares.take(buckets, axis=0)
    word_starts = words.offsets[:-1] + np.arange(len(words.offsets) - 1)
    # Normalize for overlap: each letter is counted about once per n-gram length.
    totals = (
        np.add.reduceat(char_scores, word_starts, dtype=np.int64) // _MAX_NGRAM_LENGTH
    )

    script = np.zeros(len(word_starts), np.uint8)
    script[words.spelling] = words.script
    is_known_script = model.uses_script.any(axis=1, keepdims=True)
    is_candidate = (model.uses_script | ~is_known_script)[script]
    totals = np.where(
        is_candidate, totals * is_known_script[script], np.iinfo(np.int64).min // 2
    )
    scores = np.maximum(
        totals - totals.max(axis=1, keepdims=True), -_MAX_WORD_EVIDENCE * _UNITS
    )
    # Non-candidates cost more than switching to a candidate and back, so no word gets a language of another script.
    return (
        np.where(is_candidate, scores, -2 * penalty - 1)
        .astype(np.int32)
        .take(words.spelling, axis=0)
    )


def _map_labelled(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float,
    build_batch: Callable[[pa.RecordBatch, dict[str, pa.Array]], pa.RecordBatch],
    output_schema: str,
) -> DataFrame:
    """Label texts in chunks, calling ``build_batch`` on each to produce ``doc_id`` and the ``output_schema`` columns."""
    if switch_penalty < 0:
        raise ValueError("switch_penalty can't be negative")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    penalty = round(switch_penalty * _UNITS)
    chunk_bytes = CHUNK_BYTES * 4 // max(len(model.languages), 8)

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text", chunk_bytes):
            yield build_batch(
                chunk,
                _label_texts(
                    chunk["text"], LanguageModel(**broadcast_model.value), penalty
                ),
            )

    texts = docs.select("doc_id", to_valid_utf8("text").alias("text"))
    return texts.mapInArrow(
        label_partition,
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {output_schema}",
    )


def _build_prediction_batch(
    chunk: pa.RecordBatch, labels: dict[str, pa.Array]
) -> pa.RecordBatch:
    return pa.record_batch({"doc_id": chunk["doc_id"], **labels})


def _build_passage_batch(
    chunk: pa.RecordBatch, labels: dict[str, pa.Array]
) -> pa.RecordBatch:
    passages = []
    for row_index, (text, spans) in enumerate(
        zip(chunk["text"].to_pylist(), labels["spans"].to_pylist())
    ):
        languages = [span["lang"] for span in spans] or [UNDETERMINED]
        boundaries = [0, *(span["start"] for span in spans[1:]), len(text)]
        passages += [
            (row_index, i, lang, text[boundaries[i] : boundaries[i + 1]])
            for i, lang in enumerate(languages)
        ]
    row_indices, *columns = map(list, zip(*passages))
    return pa.record_batch(
        [chunk["doc_id"].take(row_indices), *columns],
        ["doc_id", "passage", "lang", "text"],
    )


def _label_texts(
    texts: pa.Array, model: LanguageModel, penalty: int
) -> dict[str, pa.Array]:
    language_names = pa.array([*model.languages, UNDETERMINED])
    shape = (len(texts), len(model.languages))
    predicted = np.full(len(texts), len(model.languages))
    score = np.zeros(len(texts))
    words = split_words(texts)
    labels = np.empty(0, np.int64)
    if len(words.text) and model.languages:
        word_scores = score_words(words, model, penalty)
        labels = decode_labels(word_scores, words.text, penalty)
        flat_indices = np.ravel_multi_index((words.text, labels), shape)
        rows_with_words = words.text[mark_group_starts(words.text)]
        letter_counts = np.bincount(
            flat_indices, words.end - words.start, np.prod(shape)
        ).reshape(shape)[rows_with_words]
        predicted[rows_with_words] = letter_counts.argmax(axis=1)

        matching_words = np.flatnonzero(labels == predicted[words.text])
        log_likelihoods = np.add.reduceat(
            word_scores[matching_words],
            np.flatnonzero(mark_group_starts(words.text[matching_words])),
            dtype=np.int64,
        )
        likelihoods = np.exp(
            (log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)) / _UNITS
        )
        posterior = likelihoods[
            np.arange(len(likelihoods)), predicted[rows_with_words]
        ] / likelihoods.sum(axis=1)
        score[rows_with_words] = (
            posterior * letter_counts.max(axis=1) / letter_counts.sum(axis=1)
        )

    is_span_start = mark_group_starts(words.text[: len(labels)], labels)
    first_words = np.flatnonzero(is_span_start)
    last_words = np.flatnonzero(np.roll(is_span_start, -1))
    fields = [
        words.start[first_words].astype(np.int32),
        words.end[last_words].astype(np.int32),
        language_names.take(labels[first_words]),
    ]
    offsets = np.searchsorted(
        words.text[first_words], np.arange(len(texts) + 1)
    ).astype(np.int32)
    spans = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    )
    return {
        "lang_pred": language_names.take(predicted),
        "score": pa.array(score),
        "spans": spans,
    }


def _hash_ngrams(words: Words, n_buckets: int) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the hash bucket at every position of the space-prefixed word spellings.

    An n-gram may begin and end with a space. N-grams that cross into the next word get bucket 0, which scores 0.
    """
    size = len(words.letters) + len(words.offsets) - 1
    space = ord(" ")
    padded = np.append(
        np.insert(words.letters, words.offsets[:-1], space), [space] * _MAX_NGRAM_LENGTH
    ).astype(np.uint64)
    hashes = np.zeros(size, np.uint64)
    is_within_word = np.ones(size, bool)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes + padded[offset : offset + size]) * _HASH_FACTOR
        yield (
            ((hashes >> 32) * (n_buckets - 1) >> 32).view(np.int64) + 1
        ) * is_within_word
        if offset:
            is_within_word &= padded[offset : offset + size] != space


def _count_features(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's feature counts by language: n-grams per bucket, followed by words per script."""
    counts = defaultdict(lambda: np.zeros(n_buckets + len(SCRIPTS)))
    for chunk in iter_chunks(batches, "text"):
        for language in chunk["language"].unique().to_pylist():
            words = split_words(
                chunk["text"].filter(pc.equal(chunk["language"], language))
            )
            doc_word_keys, word_counts = np.unique(
                words.text * len(words.offsets) + words.spelling, return_counts=True
            )
            weights = np.bincount(
                doc_word_keys % len(words.offsets),
                np.minimum(word_counts, _MAX_REPEATS),
                len(words.offsets) - 1,
            )
            char_weights = np.repeat(weights, np.diff(words.offsets) + 1)
            for buckets in _hash_ngrams(words, n_buckets):
                counts[language][1:n_buckets] += np.bincount(
                    buckets, char_weights, n_buckets
                )[1:]
            counts[language][n_buckets:] += np.bincount(
                words.script, minlength=len(SCRIPTS)
            )
    for language, feature_counts in counts.items():
        features = np.flatnonzero(feature_counts).astype(np.int32)
        columns = {"language": np.full_like(features, language), "feature": features}
        yield pa.record_batch(
            columns | {"n": feature_counts[features].astype(np.int64)}
        )


def _build_model(
    languages: Sequence[str], ngram_counts: np.ndarray, script_counts: np.ndarray
) -> LanguageModel:
    frequencies = ngram_counts / np.maximum(
        ngram_counts.sum(axis=0, dtype=np.float64), 1
    )
    mean = frequencies.sum(axis=1, keepdims=True) / max(len(languages), 1)
    # Normalize by the cross-language mean, so an n-gram unseen in training scores 0 for every language.
    ratios = np.divide(frequencies, mean, out=np.ones_like(frequencies), where=mean > 0)
    log_shares = np.rint(
        _UNITS * np.log((1 - _SMOOTHING) * ratios + _SMOOTHING)
    ).astype(np.int16)
    return LanguageModel(
        tuple(languages),
        log_shares,
        script_counts > _MIN_SCRIPT_SHARE * script_counts.sum(axis=0),
    )
