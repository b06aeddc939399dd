"""Detect benchmark contamination in training documents by searching a positional index for benchmark n-grams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.positional_index import (
    PositionalIndex,
    build_partial_index,
    extract_terms,
)
from tillworks.llm.texts import ROW_KEY, anti_join_keys
from tillworks.operators.spreading import broadcast_if_small, lookup
from tillworks.plans.staging import stage, stage_result


def detect_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    slop: int = 0,
) -> DataFrame:
    """Report the overlap between each document in ``index`` and the ``benchmark`` (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. Matched words
    may be displaced by up to ``slop`` positions. Returns ``doc_id``, ``n_words``, ``hit_positions``
    (zero-based positions of the words inside any window match), ``item_ids`` and ``contaminated``; both arrays
    are sorted. An index can be reused across benchmarks.

    A null or empty text has no words, so it never matches. Every indexed row produces one output row, evaluated
    on its own text even if its id is duplicated or null. Items that share an id count as one, and a null
    ``item_id`` produces hits but isn't listed. Other columns are ignored. An empty index returns an
    empty result, and an empty benchmark leaves all documents uncontaminated.
    """
    windows, phrases = _build_benchmark_windows(benchmark, window_words)
    phrase_items = stage(
        lookup(windows.distinct(), phrases, ["terms"]).select("phrase_id", "item_id")
    )
    positions = F.flatten(
        F.transform(
            F.collect_set(F.array("first", "last")),
            lambda span: F.sequence(span[0], span[1]),
        )
    )
    # Aggregation state per document is bounded by the document's length and the number of benchmark items.
    hits = (
        lookup(
            index.search(phrases, slop), broadcast_if_small(phrase_items), ["phrase_id"]
        )
        .groupBy(*ROW_KEY)
        .agg(
            F.array_distinct(positions).alias("hit_positions"),
            F.collect_set("item_id").alias("item_ids"),
        )
    )
    return lookup(index.documents(), hits, ROW_KEY, "left").select(
        "doc_id",
        "n_words",
        *(
            F.sort_array(F.coalesce(name, F.array())).alias(name)
            for name in ("hit_positions", "item_ids")
        ),
        F.col("hit_positions").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window_words: int = 13, slop: int = 0
) -> DataFrame:
    """Drop the rows that ``detect_contamination`` would flag, leaving all columns unchanged."""

    def find_contaminated_keys() -> DataFrame:
        _, phrases = _build_benchmark_windows(benchmark, window_words)
        return (
            build_partial_index(docs, phrases)
            .search(phrases, slop)
            .select(*ROW_KEY)
            .distinct()
        )

    return anti_join_keys(docs, stage_result(docs.sparkSession, find_contaminated_keys))


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``terms`` of each item's sliding windows, and the distinct windows with a ``phrase_id``."""
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    items = benchmark.select("item_id", extract_terms("text").alias("words")).where(
        F.size("words") > 0
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - (window_words - 1), F.lit(1))
    )
    ngrams = F.transform(starts, lambda start: F.slice("words", start, window_words))
    windows = items.select("item_id", F.explode(ngrams).alias("terms"))
    return windows, stage(
        windows.select("terms")
        .distinct()
        .withColumn("phrase_id", F.monotonically_increasing_id())
    )
