import random

import regex

from kithdex.llm import queries
from kithdex.llm.license_templates import TEMPLATES, Template
from kithdex.llm.licenses import scan_licenses
from tests.llm.corpora import (
    make_corpus,
    sort_rows,
    make_edge_case_rows,
    collect_columns,
    generate_text,
)

COLUMNS = ("doc_id", "template_no", "n_matched", "containment", "first_word")


def shingles(text):
    words = regex.findall(
        r"(?<=identifier: )\w\S*[\w+]|[\p{L}\p{N}]+", (text or "").lower()
    )
    return list(zip(words, words[1:], words[2:]))


def brute_force_license_matches(rows):
    matches = []
    shingled_templates = [shingles(template.text) for template in TEMPLATES]
    for doc_id, text in set(rows):
        doc_shingles = shingles(text)
        doc_set = set(doc_shingles)
        for template_no, template in enumerate(shingled_templates):
            template_set, window_size = set(template), len(template) * 3 // 2
            if len(template_set & doc_set) / len(template_set) >= 0.8:
                starts = [
                    i
                    for i, shingle in enumerate(doc_shingles)
                    if shingle in template_set
                ]
                overlaps = {
                    i: len(template_set.intersection(doc_shingles[i : i + window_size]))
                    for i in starts
                }
                best_start = max(overlaps, key=overlaps.get)
                matches.append(
                    (
                        doc_id,
                        template_no,
                        overlaps[best_start],
                        overlaps[best_start] / len(template_set),
                        best_start,
                    )
                )
    return sort_rows(match for match in matches if match[3] >= 0.8)


def test_detects_every_template_at_any_offset_and_with_edits(spark):
    rng = random.Random(1)
    texts = []
    for template in TEMPLATES:
        words = template.text.split()
        texts += [
            f"{generate_text(n, n)} {template.text.upper()} {generate_text(-n, 3 * n)}"
            for n in range(4)
        ]
        for n_edits in (1, 3):
            for position in rng.choices(range(len(words)), k=n_edits):
                words[position] = "other"
            texts.append(f"{generate_text(1, 50)}\n# " + "\n# ".join(words))
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (None, f"{generate_text(1, 50_000)} All rights reserved"),
    ]
    rows.append(rows[0])
    assert collect_columns(
        scan_licenses(make_corpus(spark, rows)), *COLUMNS
    ) == brute_force_license_matches(rows)


def test_best_match_distinguishes_license_variants(spark):
    docs = make_corpus(
        spark, [(i, template.text) for i, template in enumerate(TEMPLATES)]
    )
    best_matches = (
        scan_licenses(docs).filter("best").select("doc_id", "license").distinct()
    )
    assert collect_columns(best_matches, "*") == sort_rows(
        enumerate(template.license for template in TEMPLATES)
    )


def test_scattered_shingles_do_not_match(spark):
    scattered_text = f"under the MIT dean {generate_text(1, 500)} the MIT License"
    rows = [(1, scattered_text), (2, f"{scattered_text} and under the MIT License")]
    matches = collect_columns(
        scan_licenses(make_corpus(spark, rows)), "doc_id", "license", "first_word"
    )
    assert matches == [(2, "MIT", 508)]


def test_each_spdx_tag_matches_only_its_own_license(spark):
    license_by_tag = {
        tag: tag
        for tag in ("MIT", "MIT-0", "BSD-3-Clause", "MPL-2.0", "CC-BY-NC-SA-4.0")
    }
    license_by_tag |= {
        "GPL-3.0-or-later": "GPL-3.0",
        "LGPL-2.1-only": "LGPL-2.1",
        "GPL-2.0+": "GPL-2.0",
    }
    tags = [*license_by_tag, "MIT-CMU", "BSD-3-Clause-Clear"]
    docs = make_corpus(
        spark, list(enumerate(f"/* SPDX-License-Identifier: {tag} */" for tag in tags))
    )
    assert collect_columns(scan_licenses(docs), "doc_id", "license") == list(
        enumerate(license_by_tag.values())
    )


def test_query_matches_brute_force(spark, medium_dir):
    rows = collect_columns(
        queries.read(spark, medium_dir, "documents"), "doc_id", "text"
    )
    assert collect_columns(
        queries.license_matches(spark, medium_dir), *COLUMNS
    ) == brute_force_license_matches(rows)


def test_no_matches_without_documents_or_usable_templates(spark):
    assert scan_licenses(make_corpus(spark, [])).count() == 0
    for templates in ([], [Template("X", "X", "two words")]):
        assert (
            scan_licenses(make_corpus(spark, [(1, "two words")]), templates).count()
            == 0
        )
