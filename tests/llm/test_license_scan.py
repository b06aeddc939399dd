"""License scanning tests. All files and copyright holders are fictional."""

import itertools
import math
import random
import re
import textwrap
from pathlib import PurePosixPath

import numpy as np
import pytest

from tests.llm.corpora import documents, generate_text
from tests.support import sort_rows, collect_sorted
from tillworks.llm.license_scan import UNRECOGNISED, TemplateIndex, scan_licenses
from tillworks.llm.license_templates import RIGHTS_RESERVED, TEMPLATES

MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."


def scan(spark, rows):
    return scan_licenses(
        documents(spark, rows, "doc_id bigint, path string, text string")
    )


def make_text_with_header(license_text, comment_prefix):
    lines = [
        "Copyright 2031 Example Bakery. All rights reserved.",
        "",
        *textwrap.wrap(license_text, 60),
    ]
    return "".join(f"{comment_prefix} {line}\n" for line in lines) + generate_text(
        0, 500
    )


def test_nearest_returns_tf_idf_cosine_similarity():
    index = TemplateIndex({"A": ["a b"], "B": ["a c"]})
    shared_idf = 1.0
    unique_idf = 1 + math.log(3 / 2)
    unseen_idf = 1 + math.log(3)
    # Template "a b" has the terms "a", "b" and "a b"; the query adds the unseen terms "z" and "b z".
    cosine = math.hypot(shared_idf, unique_idf, unique_idf) / math.hypot(
        shared_idf, unique_idf, unique_idf, unseen_idf, unseen_idf
    )
    assert index.nearest("A, b z") == ("A", pytest.approx(cosine))
    assert index.nearest("")[1] == 0


def test_every_template_matches_its_own_license():
    index = TemplateIndex(TEMPLATES)
    assert all(
        index.nearest(text) == (name, 1.0)
        for name, texts in TEMPLATES.items()
        for text in texts
    )


def test_detects_notices_in_header_and_body(spark):
    customized_bsd = TEMPLATES["BSD-3-Clause"][0].replace(
        "the copyright holder", "Example Bakery"
    )
    cases = [
        (make_text_with_header(customized_bsd, " *"), "BSD-3-Clause"),
        (make_text_with_header(TEMPLATES["BSD-2-Clause"][0], "//"), "BSD-2-Clause"),
        (
            make_text_with_header(
                TEMPLATES["GPL-2.0"][0].replace("This program", "Oven"), "#"
            ),
            "GPL-2.0",
        ),
        (make_text_with_header(TEMPLATES["LGPL-3.0"][0], "--"), "LGPL-3.0"),
        ("// SPDX-License-Identifier: MPL-2.0\nint main() {}", "MPL-2.0"),
        (f"{generate_text(1, 100_000)}\nLicensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("A recipe.\nAll rights reserved.", RIGHTS_RESERVED),
        (f"All rights reserved. {MIT}", "MIT"),
        ("Pat studied at MIT and lost a driving licence under the sofa.", None),
    ]
    result = scan(
        spark,
        [(doc_id, f"repo/{doc_id}", text) for doc_id, (text, _) in enumerate(cases)],
    )
    assert collect_sorted(result, "doc_id", "license") == [
        (doc_id, name) for doc_id, (_, name) in enumerate(cases)
    ]


def test_declared_license_overrides_inherited_license(spark):
    cases = {
        "// SPDX-License-Identifier: BUSL-1.1": ("BUSL-1.1", []),
        "/* SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note */": (
            "GPL-2.0",
            [],
        ),
        "# SPDX-License-Identifier: MIT OR Apache-2.0": ("Apache-2.0", ["MIT"]),
        "<!-- SPDX-License-Identifier: (LGPL-2.1-or-later AND LicenseRef-Bakery) -->": (
            "LGPL-2.1",
            [UNRECOGNISED],
        ),
        "# SPDX-License-Identifier: MIT-0": (UNRECOGNISED, []),
        "Licensed under the Eclipse Public License 2.0": ("EPL-2.0", []),
        "Copyright 2020 Foo Bar Inc, released under the MIT License": ("MIT", []),
        "Not licensed under the MIT License": (UNRECOGNISED, []),
        f"This is no longer released under the MIT License. {APACHE}": (
            "Apache-2.0",
            [],
        ),
        "Licensed under the Apache License, Version 1.1.": (UNRECOGNISED, []),
        "All rights reserved. Licensed under the Bakery Community Terms.": (
            UNRECOGNISED,
            [],
        ),
        "Use of this file is governed by the Bakery Source License.": (
            UNRECOGNISED,
            [],
        ),
        make_text_with_header(TEMPLATES["Apache-2.0"][0], "#"): ("Apache-2.0", []),
    }
    rows = [
        (doc_id, f"a/{doc_id}.c", f"{text}\nint main() {{}}")
        for doc_id, text in enumerate(cases)
    ]
    result = scan(spark, [*rows, (None, "a/LICENSE", MIT)]).dropna(subset="doc_id")
    expected = [(doc_id, "own", *case) for doc_id, case in enumerate(cases.values())]
    assert (
        collect_sorted(result, "doc_id", "origin", "license", "also_found") == expected
    )


def test_random_directory_tree_matches_dense_tf_idf_and_ancestor_lookup(spark):
    def count_terms(text):
        words = re.findall(
            r"\d+(?:\.\d+)+|[^\W_]+", text.lower().replace("licence", "license")
        )
        terms = [*words, *map(" ".join, itertools.pairwise(words))]
        return np.bincount(
            [vocabulary.setdefault(term, len(vocabulary)) for term in terms],
            minlength=3000,
        )

    def compute_normalized_tf_idf(term_counts):
        tf_idf = (
            np.where(term_counts > 0, 1 + np.log(np.maximum(term_counts, 1)), 0) * idf
        )
        return tf_idf / np.linalg.norm(tf_idf, axis=-1, keepdims=True)

    def match_license(path):
        similarities = template_vectors @ compute_normalized_tf_idf(
            count_terms(files[path])
        )
        return (
            names[similarities.round(9).argmax()],
            pytest.approx(similarities.max()),
            str(path),
        )

    vocabulary, rng = {}, random.Random(2)
    names, template_counts = zip(
        *[
            (name, count_terms(text))
            for name, texts in sorted(TEMPLATES.items())
            for text in texts
        ]
    )
    doc_freq = sum(
        np.any([count_terms(text) for text in texts], axis=0)
        for texts in TEMPLATES.values()
    )
    idf = 1 + np.log((1 + len(TEMPLATES)) / (1 + doc_freq))
    template_vectors = compute_normalized_tf_idf(np.array(template_counts))
    notices = [
        f"Oven: {text}"
        for texts in TEMPLATES.values()
        for text in texts
        if text.startswith("Distributed")
    ]
    folders = [
        PurePosixPath(*rng.choices("abc", k=rng.randint(1, 4))) for _ in range(200)
    ]
    files = {folder / "LICENSE": rng.choice(notices) for folder in folders[:12]}
    files |= {
        folder / f"{n}.c": rng.choice([None, None, rng.choice(notices)])
        for n, folder in enumerate(folders)
    }

    result = scan(
        spark, [(0, str(path), text) for path, text in files.items()]
    ).collect()
    assert len(result) == len(files)
    for row in result:
        path = PurePosixPath(row["path"])
        license_path = next(
            (
                file
                for file in [path, *(parent / "LICENSE" for parent in path.parents)]
                if files.get(file)
            ),
            None,
        )
        assert (row["license"], row["cosine"], row["license_path"]) == (
            match_license(license_path) if license_path else (None,) * 3
        )


def test_additional_licenses_are_listed_and_inherited(spark):
    result = scan(spark, [(1, "a/LICENSE", f"{MIT}\n\n{APACHE}"), (2, "a/x", "code")])
    assert (
        collect_sorted(result, "license", "also_found") == [("Apache-2.0", ["MIT"])] * 2
    )


def test_files_inherit_from_nearest_ancestor_license_file(spark, as_if_large):
    files = {
        "a/LICENSE": (TEMPLATES["MIT"][1], "MIT", "own"),
        "a/src/deep/x.py": ("code", "MIT", "inherited"),
        "a/src/own.py": (APACHE, "Apache-2.0", "own"),
        "a/src/license.py": ("code", "MIT", "inherited"),
        "a/vendor/COPYING.txt": (APACHE, "Apache-2.0", "own"),
        "a/vendor/LICENSE-MIT": (MIT, "MIT", "own"),
        "a//vendor/lib/y.c": (None, "Apache-2.0", "inherited"),
        "a/vendored/z.c": ("", "MIT", "inherited"),
        "a/secret/licence.md": ("Ask us first.", UNRECOGNISED, "own"),
        "a/secret/k.c": ("code", UNRECOGNISED, "inherited"),
        "b/x.py": ("code", None, "none"),
    }
    result = scan(
        spark,
        [(doc_id, path, case[0]) for doc_id, (path, case) in enumerate(files.items())],
    )
    assert collect_sorted(result, "path", "license", "origin") == sorted(
        (path, *case[1:]) for path, case in files.items()
    )


def test_edge_cases_return_one_row_per_input_row(spark):
    rows = [(1, "LICENSE", MIT)] * 2 + [
        (None, "/x/y", "a"),
        (1, "", None),
        (2, None, "a"),
        (3, None, MIT),
    ]
    assert collect_sorted(
        scan(spark, rows), "doc_id", "license", "license_path"
    ) == sort_rows(
        [
            *[(1, "MIT", "LICENSE")] * 3,
            (None, "MIT", "LICENSE"),
            (2, None, None),
            (3, "MIT", None),
        ]
    )
    assert collect_sorted(scan(spark, [])) == []
