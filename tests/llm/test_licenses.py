"""Test licence detection on verbatim and edited notices embedded in synthetic prose."""

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    create_documents_df,
)
from tillhouse.llm.license_templates import TEMPLATES, Template
from tillhouse.llm.licenses import LicenseIndex, scan_licenses


def plain_template_text(template):
    return template.wording.replace("{", "").replace("}", "").removesuffix(".")


def best_alignment(template, words):
    """Return the score and matched word count of the best local alignment, using unbanded Smith-Waterman."""
    best, row = (0, 0), [(0, 0)] * (len(words) + 1)
    for template_word in template:
        prev_row, row = row, [(0, 0)]
        for i, word in enumerate(words):
            steps = [
                (score - 1, matched)
                for score, matched in (prev_row[i], prev_row[i + 1], row[-1])
                if score > 1
            ]
            if word == template_word:
                steps.append((prev_row[i][0] + 2, prev_row[i][1] + 1))
            row.append(max(steps, default=(0, 0)))
        best = max(best, *row)
    return best


def test_detects_every_template_span_without_false_positives(spark):
    gen = TextGenerator(7)
    positives = [
        f"🌿 {gen.prose(1)}\n{plain_template_text(template)}.\n{gen.prose(1)}"
        for template in TEMPLATES
    ]
    scanned = collect_by_id(
        scan_licenses(
            create_documents_df(spark, [*positives, *EDGE_CASE_TEXTS, gen.prose(50)])
        )
    )
    for doc_id, template in enumerate(TEMPLATES):
        row = scanned.pop(doc_id)
        actual = [
            (match.license, match.coverage, row.text[match.start : match.end])
            for match in row.matches
        ]
        assert actual == [(template.license, 1.0, plain_template_text(template))]
    assert all(row.matches == row.licenses == [] for row in scanned.values())


def test_distinguishes_similar_notices_and_never_matches_across_documents(spark):
    expected = {
        "Released under the Acme License.": [],
        "Licensed under the Apache License, Version 1.0": [],
        "RELEASED UNDER THE “MIT” LICENSE. All rights\nreserved!": [
            "LicenseRef-All-Rights-Reserved",
            "MIT",
        ],
        "licensed under the GNU Lesser General Public License version 3": ["LGPL-3.0"],
        "Licensed under the terms of the Apache License (Version 2.0)": ["Apache-2.0"],
        "Licensed under the": [],
        "MIT License": [],
    }
    scanned = scan_licenses(
        create_documents_df(spark, list(expected))
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    assert {row.text: row.licenses for row in scanned.collect()} == expected


def test_detects_spdx_tags_and_web_footers(spark):
    expected = {
        "// SPDX-License-Identifier: MIT\nint main() {}": ["MIT"],
        "// SPDX-License-Identifier: MIT-0": ["MIT-0"],
        "# SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
        "/* SPDX-License-Identifier: LGPL-2.1-only */": ["LGPL-2.1"],
        "SPDX-License-Identifier: CC-BY-NC-SA-4.0": ["CC-BY-NC-SA-4.0"],
        "SPDX-License-Identifier: Apache-2.0 OR MIT": ["Apache-2.0"],
        "SPDX-License-Identifier: LicenseRef-Acme": [],
        "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
        "Text is available under the Creative Commons Attribution-ShareAlike 4.0 License": [
            "CC-BY-SA-4.0"
        ],
        "Released under the MIT Licence": ["MIT"],
    }
    assert {
        row.text: row.licenses
        for row in scan_licenses(create_documents_df(spark, list(expected))).collect()
    } == expected


@pytest.mark.parametrize("seed", range(20))
def test_banded_coverage_matches_full_alignment(seed):
    gen = TextGenerator(seed)
    template = gen.words(80)
    words = [*gen.words(30), *gen.edited(template, 14), *gen.words(30)]
    index = LicenseIndex(
        [Template("Own", " ".join(template))], min_coverage=0.5, band=12
    )
    ((match,),) = index.scan(pa.array([" ".join(words)]))["matches"].to_pylist()
    assert match["coverage"] == best_alignment(template, words)[1] / 80


def test_rejects_template_too_short_to_fingerprint():
    with pytest.raises(ValueError, match="template needs"):
        LicenseIndex([Template("Own", "two words")], 0.8, 12)
