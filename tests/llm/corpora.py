"""Small synthetic corpora and pure-Python reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence

import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df, sample_dir

Docs = Sequence[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """text_key Text_Key_ hash content count size draw bucket budget epochs threshold copy toxic evidence
    score fingerprint component term position variant spans license folder part place payload keep_id _salt
    n length block form root step depth shard language a.b""".split()


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sample_rows(table: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    rows = pq.read_table(
        f"{sample_dir(scale)}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(
    spark: SparkSession, rows: Sequence[tuple], ddl: str = "doc_id bigint, text string"
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that conflict with the operators' internal names."""
    return with_conflicting_columns(make_df(spark, ddl, rows).coalesce(3))


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents with null, empty and very long texts, duplicate texts, rows and ids, and null and extreme ids."""
    text_a = generate_text(1, 60)
    text_b = generate_text(2, 40)
    long_text = generate_text(3, 70_000)
    return [
        (1, text_a),
        (2, text_a),
        (2, text_a),
        (3, text_a.upper()),
        (4, None),
        (5, ""),
        (6, " \t\r\n\x0b\x0c"),
        (7, text_b),
        (7, f"{generate_text(4, 20)} {text_b}"),
        (8, "Ünï cödé 𝒳 ÀB\x1fc\x00 İ"),
        (9, "ünï cödé 𝒳 Àb\x1fC\x00 İ"),
        (10, long_text),
        (11, f"{long_text[200_000:]}\n\n{generate_text(5, 9)}"),
        (None, f"{text_b} tail"),
        (None, generate_text(6, 30)),
        (-(2**63), "one"),
        (2**63 - 2, "one"),
    ]


def id_order(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def extract_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def simhash(text: str | None, shingle_size: int = 3) -> int:
    tokens = split_words(lower_ascii(text))
    shingles = [
        " ".join(tokens[i : i + shingle_size])
        for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes: set[int], edges) -> set[frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return set(components.values())


def hamming_components(fingerprints: set[int], radius: int) -> set[frozenset[int]]:
    pairs = itertools.combinations(fingerprints, 2)
    return connected_components(
        fingerprints,
        (pair for pair in pairs if (pair[0] ^ pair[1]).bit_count() <= radius),
    )


def near_duplicate_groups(docs: Docs, radius: int) -> list[tuple]:
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in docs]
    groups = {
        fp: group
        for group in hamming_components({fp for _, fp in fingerprints}, radius)
        for fp in group
    }
    ids_by_group = defaultdict(list)
    for doc_id, fp in fingerprints:
        ids_by_group[groups[fp]].append(doc_id)
    return [
        (doc_id, fp, min(ids_by_group[groups[fp]], key=id_order))
        for doc_id, fp in fingerprints
    ]


def windows(tokens: Sequence[str], window_size: int) -> list[tuple[str, ...]]:
    return [
        tuple(tokens[start : start + window_size])
        for start in range(len(tokens) - window_size + 1)
    ]


def remove_duplicate_substrings(docs: Docs, window_size: int) -> list[tuple]:
    min_doc_ids: dict[tuple, float] = defaultdict(lambda: math.inf)
    for doc_id, text in docs:
        for window in windows(split_words(text), window_size):
            min_doc_ids[window] = min(min_doc_ids[window], id_order(doc_id))
    result = []
    for doc_id, text in docs:
        tokens = split_words(text)
        duplicate_starts = [
            start
            for start, window in enumerate(windows(tokens, window_size))
            if min_doc_ids[window] < id_order(doc_id)
        ]
        removed_positions = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(tokens)
            if position not in removed_positions
        )
        result.append((doc_id, len(tokens), len(removed_positions), deduplicated_text))
    return result


def compute_contamination(
    docs: Docs, benchmark_items: Docs, window_size: int
) -> list[tuple]:
    item_ids_by_window = defaultdict(set)
    for item_id, text in benchmark_items:
        for window in windows(
            extract_terms(text), max(1, min(window_size, len(extract_terms(text))))
        ):
            item_ids_by_window[window].add(item_id)
    result = []
    for doc_id, text in docs:
        tokens = extract_terms(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in {len(window) for window in item_ids_by_window}:
            for start, window in enumerate(windows(tokens, length)):
                if window in item_ids_by_window:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_window[window] - {None}
        result.append(
            (
                doc_id,
                len(tokens),
                sorted(matched_positions),
                sorted(matched_item_ids),
                bool(matched_positions),
            )
        )
    return result


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def spelling_groups(
    occurrences: Iterable[str | None], min_length: int, min_count: int, min_ratio: int
) -> list[tuple]:
    """Group spelling variants by enumerating every single-character deletion and substitution of each word."""
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word or "") >= min_length and n >= min_count
    }
    alphabet = set("".join(counts))
    neighbors = defaultdict(set)
    for word in counts:
        for position, letter in itertools.product(range(len(word)), ["", *alphabet]):
            if (
                variant := word[:position] + letter + word[position + 1 :]
            ) in counts and variant != word:
                neighbors[word].add(variant)
                neighbors[variant].add(word)
    top_neighbors = {
        word: min(variants, key=lambda variant: (-counts[variant], variant))
        for word, variants in neighbors.items()
    }
    corrections = {
        word: variant
        for word, variant in top_neighbors.items()
        if counts[variant] >= min_ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    ]


def trie_nodes(conversations: Mapping[int, Sequence[tuple[str, str]]]) -> list[tuple]:
    """Build a trie node for every conversation prefix, rolling up leaf and saved-word counts to its ancestors."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(node[:-1] for node in ids_by_prefix if node)
    leaf_counts = Counter()
    saved_words = Counter()
    for node, ids in ids_by_prefix.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            saved_words[node[:depth]] += (
                (len(ids) - 1) * len(split_words(node[-1][1])) if node else 0
            )
    return [
        (
            *(ids[0], len(node), ids_by_prefix[node[:-1]][0] if node else None),
            *(len(ids), child_counts[node], leaf_counts[node], saved_words[node]),
            sha256(
                ",".join(
                    str(conv_id)
                    for conv_id in ids
                    if len(conversations[conv_id]) == len(node)
                )
            ),
        )
        for node, ids in ids_by_prefix.items()
    ]
