"""Detect the license of every file in a directory tree.

Passages that mention licensing are matched against templates by cosine similarity of sparse TF-IDF vectors. A file
that declares no license inherits from the nearest ancestor folder containing a license file. Inheritance is
resolved by joining each distinct folder's ancestors to the licensed folders.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from tillworks.llm.texts import to_valid_utf8
from tillworks.operators.spreading import salted_lookup
from tillworks.plans.staging import stage

# Reported for a license file or notice that matches no template. It still blocks inheritance from ancestor folders.
UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_NAME = r"(?i)^((un)?licen[cs]e|copying|copyright)([-_][\w.-]*|\.(txt|md|rst|lesser|lib|apache|bsd|mit))?$"
_OFFERED_UNDER = r"(?:released|distributed|available|published) under"
_LICENSE_KEYWORDS = rf"(?i)licen[cs]|copyright|rights reserved|permission|redistribut|public domain|proprietary|cc0|{_OFFERED_UNDER}"
_SPDX_TAG = re.compile(r"SPDX-License-Identifier:(.*)", re.IGNORECASE)
# The parts of an SPDX expression other than license identifiers: operators, exceptions and version ranges.
_SPDX_SYNTAX = re.compile(
    r"\bWITH\s+\S+|-only\b|-or-later\b|(?<![\w-])(?:AND|OR)(?![\w-])", re.IGNORECASE
)
_COPYRIGHT_HOLDER = re.compile(
    r"(?im)(?:copyright|©)(?:\s|\(c\)|©){0,9}\d{4}.{0,200}?(?=\b(?:all rights|licen[cs]ed|released|distributed)\b|$)"
)
_NEGATED_LICENSE_STATEMENT = re.compile(
    rf"(?im)(?:\bnot|n't|\bno longer) (?:\w+ )?(?:licen[cs]ed under|{_OFFERED_UNDER}).*?(?:[.;]\s|$)"
)
# Phrases that declare license terms, whether or not the license is a known one.
_LICENSE_STATEMENT = re.compile(
    rf"(?im)(?:licen[cs]ed under|(?:{_OFFERED_UNDER}|subject to|governed by)(?=.{{0,80}}(?:licen[cs]e|(?-i:[A-Z]PL))))"
    r"(?! (?:the|this) licen[cs]e\b)|^[^\w\n]*licen[cs]e: *\w|proprietary and confidential"
)
_VERSION = re.compile(r"(?i)(?<=version )\d+(?:\.\d+)?|\b\d+\.\d+\b")
_COMMENT_BLOCK = re.compile(r"(?:^[ \t]*(?:#|//|/?\*|--|;|%).*\n?)+", re.MULTILINE)
_WORDLESS_LINES = re.compile(r"\n(?:[^\w\n]*\n)+")
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n")


class _LicenseMatch(NamedTuple):
    license: str | None = None
    cosine: float | None = None
    also_found: Sequence[str] = ()


class TemplateIndex:
    """Inverted index of the templates as L2-normalised TF-IDF vectors of unigrams and bigrams.

    A term's IDF decreases with the number of licenses that use it. Out-of-vocabulary terms get the highest IDF,
    so text that appears in no template lowers every similarity score.
    """

    def __init__(self, templates: Mapping[str, Sequence[str]]) -> None:
        template_terms = [
            (name, _count_terms(text))
            for name, texts in sorted(templates.items())
            for text in texts
        ]
        doc_freq = Counter(
            term
            for _, term in {
                (name, term) for name, terms in template_terms for term in terms
            }
        )
        self._unseen = 1 + math.log(1 + len(templates))
        self._rarity = {
            term: self._unseen - math.log(1 + count) for term, count in doc_freq.items()
        }
        self._licenses = [name for name, _ in template_terms]
        postings = defaultdict(list)
        for template_id, (_, terms) in enumerate(template_terms):
            for term, weight in self._vector(terms).items():
                postings[term].append((template_id, weight))
        self._postings = {
            term: tuple(map(np.array, zip(*pairs))) for term, pairs in postings.items()
        }

    def nearest(self, passage: str) -> tuple[str, float]:
        """Return the license and cosine similarity of the closest template. Ties are broken by license name."""
        similarities = np.zeros(len(self._licenses))
        for term, weight in self._vector(_count_terms(passage)).items():
            if term in self._postings:
                template_ids, weights = self._postings[term]
                similarities[template_ids] += weight * weights
        best_id = int(similarities.round(9).argmax())
        return self._licenses[best_id], round(float(similarities[best_id]), 9)

    def _vector(self, term_counts: Counter) -> dict[str, float]:
        weights = {
            term: (1 + math.log(n)) * self._rarity.get(term, self._unseen)
            for term, n in term_counts.items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_cosine: float = 0.7,
) -> DataFrame:
    """Detect the license of each row in ``files`` (``doc_id``, ``path``, ``text``).

    Paths are split on slashes, so prefix them with the repository name to keep repositories separate. Returns
    ``doc_id``, ``path``, ``license``, its ``cosine``, its ``origin`` (``own``, ``inherited`` or ``none``) and
    the ``license_path`` of the file that declares it. The full text is searched for notices, and the
    longest match is used; ``also_found`` lists the other licenses matched in that file. Multiple license
    files in a folder are ranked by similarity, then license name and path. A file whose declared terms match
    no template, or that has only negated license statements, is ``NOASSERTION`` and never inherits.

    Null text is treated as empty and can only inherit. A file with a null path uses only its own notice. Each input
    row produces one output row, regardless of its id. Other columns are ignored, and empty input gives empty output.
    A very long text that mentions licensing needs tens of times its size in task memory.
    """
    if not any(templates.values()):
        raise ValueError("give at least one template")
    path_parts = F.array_remove(F.split("path", "/"), "")
    is_license_file = F.coalesce(
        F.try_element_at(path_parts, F.lit(-1)).rlike(_LICENSE_FILE_NAME), F.lit(False)
    )
    prepared = files.select(
        "doc_id",
        "path",
        F.array_join(
            F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))), "/"
        ).alias("folder"),
        is_license_file.alias("is_license_file"),
        to_valid_utf8("text").alias("text"),
    )

    def detect_licenses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(templates)
        match_type = pa.struct(
            {
                "license": pa.string(),
                "cosine": pa.float64(),
                "also_found": pa.list_(pa.string()),
            }
        )
        for batch in batches:
            matches = [_LicenseMatch()] * len(batch)
            for row in np.flatnonzero(
                pc.or_(
                    batch["is_license_file"],
                    pc.match_substring_regex(batch["text"], _LICENSE_KEYWORDS),
                )
            ):
                text = batch["text"][row].as_py()
                match_full_text = batch["is_license_file"][row].as_py()
                matches[row] = _detect_file_license(
                    index, text, match_full_text, min_cosine
                )
            yield batch.drop_columns("text").append_column(
                "found", pa.array(matches, match_type)
            )

    match_ddl = "found struct<license string, cosine double, also_found array<string>>"
    declared_license = F.when(
        F.col("found.license").isNotNull(),
        F.col("found").withField("license_path", F.col("path")),
    )
    detected = prepared.mapInArrow(
        detect_licenses, f"{prepared.drop('text').schema.toDDL()}, {match_ddl}"
    )
    scanned = stage(detected.withColumn("own", declared_license).drop("found"))
    own_license = F.col("own")
    origin = (
        F.when(own_license.isNotNull(), "own")
        .when(F.col("terms").isNotNull(), "inherited")
        .otherwise("none")
    )
    return (
        salted_lookup(
            scanned,
            _resolve_inherited_licenses(scanned),
            ["folder"],
            ["doc_id", "path"],
            "left",
        )
        .withColumns({"origin": origin, "terms": F.coalesce(own_license, "terms")})
        .select(
            "doc_id",
            "path",
            "terms.license",
            "terms.cosine",
            "origin",
            "terms.license_path",
            "terms.also_found",
        )
    )


def _resolve_inherited_licenses(scanned: DataFrame) -> DataFrame:
    """Return the ``terms`` of the nearest license file for each ``folder`` with one in it or in an ancestor."""
    best_match = F.min_by(
        "own", F.struct(-F.coalesce("own.cosine", F.lit(0.0)), "own.license", "path")
    ).alias("terms")
    licensed_folders = stage(
        scanned.where("is_license_file")
        .groupBy(F.col("folder").alias("ancestor"))
        .agg(best_match)
    )
    depths = F.sequence(F.lit(0), F.size(F.split("folder", "/")))
    prefixes = F.transform(
        depths,
        lambda depth: F.call_function("substring_index", "folder", F.lit("/"), depth),
    )
    folders = scanned.select("folder").where(F.col("folder").isNotNull()).distinct()
    candidates = salted_lookup(
        folders.withColumn("ancestor", F.explode(prefixes)),
        licensed_folders,
        ["ancestor"],
        ["folder"],
    )
    return candidates.groupBy("folder").agg(
        F.max_by("terms", F.length("ancestor")).alias("terms")
    )


def _detect_file_license(
    index: TemplateIndex, text: str, is_license_file: bool, min_cosine: float
) -> _LicenseMatch:
    """Match a file's SPDX tags and license passages against the templates, ignoring copyright holders and years."""
    expressions = _SPDX_SYNTAX.sub(" ", " ".join(_SPDX_TAG.findall(text)))
    tags = [
        f"SPDX-License-Identifier: {name}"
        for name in re.findall(r"\w(?:[\w.:-]*\w)?", expressions)
    ]
    text, n_negations = _NEGATED_LICENSE_STATEMENT.subn(
        " ", _COPYRIGHT_HOLDER.sub(" ", _SPDX_TAG.sub(" ", text))
    )
    segments = [
        *_COMMENT_BLOCK.findall(text),
        *_WORDLESS_LINES.split(text),
        *_SENTENCE_END.split(text),
    ]
    passages = [text] * is_license_file + [
        passage for passage in segments if re.search(_LICENSE_KEYWORDS, passage)
    ]

    candidates, has_unknown_tag = [], False
    # SPDX identifiers must match exactly: a near match refers to a different license.
    for passage, threshold in (
        dict.fromkeys(passages, min_cosine) | dict.fromkeys(tags, 1.0)
    ).items():
        name, cosine = index.nearest(passage)
        if cosine >= threshold and not _has_version_mismatch(passage, name):
            candidates.append(
                (name == RIGHTS_RESERVED, -len(_count_terms(passage)), -cosine, name)
            )
            text = text.replace(passage, "\n")
        else:
            has_unknown_tag |= passage in tags
    detected_licenses = {name for *_, name in candidates} - {RIGHTS_RESERVED}
    if has_unknown_tag or _LICENSE_STATEMENT.search(text):
        detected_licenses.add(UNRECOGNISED)
    if not candidates or detected_licenses == {UNRECOGNISED}:
        return _LicenseMatch(
            UNRECOGNISED
            if detected_licenses or n_negations or is_license_file
            else None
        )
    *_, negated_cosine, name = min(candidates)
    return _LicenseMatch(name, -negated_cosine, sorted(detected_licenses - {name}))


def _has_version_mismatch(passage: str, license_name: str) -> bool:
    """Check for conflicting version numbers, which barely affect similarity but indicate a different license."""
    expected, declared = (
        {float(version) for version in _VERSION.findall(text)}
        for text in (license_name, passage)
    )
    return bool(expected and declared) and not expected & declared


def _count_terms(text: str) -> Counter:
    words = re.findall(
        r"\d+(?:\.\d+)+|[^\W_]+", text.lower().replace("licence", "license")
    )
    return Counter([*words, *map(" ".join, itertools.pairwise(words))])
