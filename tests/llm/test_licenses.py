"""Test license scanning on injected notices and against a brute-force window search."""

import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    to_multiset,
    documents,
    replace_words,
    generate_text,
    word_ngrams,
)
from tracelake.llm import jobs
from tracelake.llm.license_texts import TEMPLATES
from tracelake.llm.licenses import LicenseScanner, scan_licenses
from tracelake.llm.minhash import min_bands_required, shingle_set

SCANNER = LicenseScanner(TEMPLATES, shingle_words=3, min_containment=0.8)


def test_each_template_matches_only_its_own_license_at_any_offset():
    offsets = range(0, 200, 9)
    labeled_texts = [
        (
            name,
            f"{generate_text(offset, offset)} {text} {generate_text(1, 7 * offset % 5)}",
        )
        for name, text in TEMPLATES
        for offset in offsets
    ]
    results = SCANNER.scan([text.encode() for _, text in labeled_texts])
    assert [licenses for licenses, _ in results] == [
        [name] for name, _ in labeled_texts
    ]


def test_lsh_scan_matches_exact_containment():
    rng = random.Random(0)
    templates = [
        (f"L{size}", generate_text(size, size))
        for size in (3, 4, 9, 17, 32, 33, 70, 150)
    ]
    texts, expected = [], []
    for i in range(600):
        name, template = rng.choice(templates)
        notice = replace_words(template, *rng.sample(range(150), rng.randrange(25)))
        template_shingles = shingle_set(template.encode(), 3)
        texts.append(
            f"{generate_text(1000 + i, rng.randrange(400))} {notice} {generate_text(2000 + i, 30)}".encode()
        )
        expected.append(
            [name]
            * (
                5 * len(template_shingles & shingle_set(notice.encode(), 3))
                >= 4 * len(template_shingles)
            )
        )
    assert [
        licenses for licenses, _ in LicenseScanner(templates, 3, 0.8).scan(texts)
    ] == expected
    assert 150 < expected.count([]) < 450


def reference_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def all_matches(text):
    """Return the licenses found in the text by comparing every window with every template."""
    words, licenses = reference_words(text), set()
    for name, template in TEMPLATES:
        template_words = reference_words(template)
        template_shingles, text_shingles = set(
            word_ngrams(template_words, min(3, len(template_words)))
        ), word_ngrams(words, min(3, len(template_words)))
        windows = (
            text_shingles[start : start + 2 * len(template_words)]
            for start, shingle in enumerate(text_shingles)
            if shingle in template_shingles
        )
        if any(
            5 * len(template_shingles.intersection(window))
            >= 4 * len(template_shingles)
            for window in windows
        ):
            required_patterns = (
                r"\W+".join(reference_words(phrase))
                for phrase in re.findall(r"(?s)\[(.*?)]", template)
            )
            suffix_pattern = (
                r"(?:(?<=\d)[-.]0)?+(?:[-.](?:only|or|license)\b|(?![-.]?\w))"
            )
            if all(
                re.search(rf"(?i)(?<!\w)(?<!\w[-.]){pattern}{suffix_pattern}", text)
                for pattern in required_patterns
            ):
                licenses.add(name)
    return licenses


def test_scan_matches_brute_force_search():
    rng, texts = random.Random(1), []
    for i, (_, template) in enumerate(
        rng.choices(TEMPLATES, [len(text) ** 0.5 for _, text in TEMPLATES], k=300)
    ):
        notice = " ".join(re.sub(r"[][]", "", template).split())
        positions = rng.choices(
            range(notice.count(" ") + 1), k=rng.choice([0, 0, 1, 2, 5])
        )
        texts.append(
            f"{generate_text(i, rng.randrange(60))} {replace_words(notice, *positions)} {generate_text(-i, 5)}"
        )
    actual = [
        {match.license for match in matches}
        for matches in SCANNER.matches([text.encode() for text in texts])
    ]
    assert actual == list(map(all_matches, texts)) and 75 < actual.count(set()) < 225


GNU_NOTICE = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}
    Public License as published by the Free Software Foundation; either version {}, or (at your option) any later
    version."""
NOTICES = {
    GNU_NOTICE.format("General", "1"): "GPL-1.0",
    GNU_NOTICE.format("Library General", "2 of the License"): "LGPL-2.0",
    GNU_NOTICE.format("Lesser General", "2.1 of the License"): "LGPL-2.1",
    GNU_NOTICE.format("General", "3.0 of the License"): "GPL-3.0",
    "SPDX-License-Identifier: MIT-0": "MIT-0",
    "SPDX-License-Identifier: EPL-2.0": "EPL-2.0",
    "SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
    "MIT License": "MIT",
    "License: MIT\n0 stars": "MIT",
    # Near misses that must not match; some are fictional licenses.
    GNU_NOTICE.format("General", "4 of the License"): None,
    GNU_NOTICE.format("General", "2.5 of the License"): None,
    GNU_NOTICE.format("Simpler General", "3 of the License"): None,
    "SPDX-License-Identifier: MIT-CMU": None,
    "SPDX-License-Identifier: BSD-3-Clause-LBNL": None,
    """Licensed under the Solderpad License, Version 2.0 (the "License"); you may not use this file except in
    compliance with the License.""": None,
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.1.": None,
    "a non-MIT license": None,
}


@pytest.mark.parametrize("notice", NOTICES, ids=range(len(NOTICES)))
def test_distinguishes_similar_licenses(notice):
    assert SCANNER.scan([notice.encode()])[0][0] == [NOTICES[notice]] * bool(
        NOTICES[notice]
    )


def test_band_count_is_minimal_for_miss_probability():
    bands = min_bands_required(0.2, rows=2, miss_probability=1e-6)
    assert (1 - 0.2**2) ** bands <= 1e-6 < (1 - 0.2**2) ** (bands - 1)


def test_lists_notices_in_order_ignoring_case_and_punctuation():
    text = f"/* ALL RIGHTS\n * RESERVED */ {generate_text(0, 5_000)} “CC BY‑NC 4.0”"
    ((_, notices),) = SCANNER.scan([text.encode()])
    assert notices == [
        ("LicenseRef-All-Rights-Reserved", 1.0, 0, 3),
        ("CC-BY-NC-4.0", 1.0, 5003, 5),
    ]


def test_edge_case_rows_have_no_license(spark):
    docs = [
        *EDGE_CASE_DOCS,
        (1, "Released under the MIT License."),
        (2, "The license of the MIT"),
    ]
    scanned_df = scan_licenses(documents(spark, docs, "licenses", "col")).selectExpr(
        "doc_id", "size(licenses)", "col"
    )
    assert to_multiset(scanned_df) == to_multiset(
        (doc_id, doc_id == 1, "col") for doc_id, _ in docs
    )
    assert scan_licenses(documents(spark, [])).collect() == []
    assert (
        scan_licenses(documents(spark, docs[-2:]), [("none", None)]).first().notices
        == []
    )


def test_job_detects_license_lines_in_sample(spark, sample_dir):
    license_lines = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    docs = jobs.read_table(spark, sample_dir, "documents").collect()
    expected = (
        (
            doc.doc_id,
            ",".join(name for name, line in license_lines.items() if line in doc.text),
        )
        for doc in docs
    )
    assert to_multiset(
        jobs.license_scan(spark, sample_dir).select("doc_id", "licenses")
    ) == to_multiset(expected)
