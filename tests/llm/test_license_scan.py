"""Test the licence scanner on synthetic notices."""

import re
from random import Random

from orderloom.llm.license_scan import BASE_PHRASES, SIGNATURE_WORDS, scan_licenses
from orderloom.llm.license_signatures import SIGNATURES
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, ascii_lower

LICENSE_NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "GNU Lesser General Public License v2.1 or later": ["lgpl-2.1-or-later"],
    "the GNU Affero General Public License": ["agpl"],
    "GNU General Public License as published by the Free Software Foundation; either version 2 of the License, "
    "or (at your option) any later version.": ["gpl-2.0-or-later"],
    "Dual: GPLv3 / MPL-2.0": ["gpl-3.0", "mpl-2.0"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "https://creativecommons.org/licenses/by-nc-sa/3.0/": ["cc-by-nc-sa-3.0"],
    "Creative Commons Attribution-ShareAlike": ["cc-by-sa"],
    "SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "Licensed under our house rules": ["unknown"],
    "It is not licensed under the GPL, and not in the public domain.": [],
    "Tous droits réservés. All\nrights   reserved": ["all-rights-reserved"] * 2,
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": [
        "mit"
    ],
    "Wir kommen mit dem Zug; submit licenses; acc by; mit licenseé": [],
}
PATTERNS = [re.compile(f"(?:{signature.pattern})(?= |$)") for signature in SIGNATURES]


def split_normalised_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def detections(words: list[str]) -> list[tuple]:
    """Match every rule at every word position without a keyword prefilter, then resolve overlaps pairwise."""
    best_matches = []
    for start in range(len(words)):
        context = " ".join(words[start : start + SIGNATURE_WORDS])
        matches = [
            (rule, match)
            for rule, pattern in zip(SIGNATURES, PATTERNS)
            if (match := pattern.match(context))
        ]
        if matches:
            rule, match = max(
                matches,
                key=lambda candidate: (
                    candidate[0].evidence.priority,
                    candidate[1].end(),
                ),
            )
            best_matches.append(
                (rule, set(range(start, start + match[0].count(" ") + 1)))
            )
    return [
        (rule.label, min(span), max(span), rule.evidence.confidence)
        for rule, span in best_matches
        if rule.label
        and not any(
            other.evidence.priority > rule.evidence.priority and span & other_span
            for other, other_span in best_matches
        )
        and not any(
            other.evidence is rule.evidence and span < other_span
            for other, other_span in best_matches
        )
    ]


def test_assigns_most_specific_label(spark):
    results = scan_licenses(
        create_documents_df(spark, list(enumerate(LICENSE_NOTICES))), carry=["text"]
    ).collect()
    assert {
        row.text: [detection.label for detection in row.detections] for row in results
    } == LICENSE_NOTICES


def test_prefiltered_scan_matches_brute_force(spark):
    rng = Random(0)
    fragments = [
        *LICENSE_NOTICES,
        *BASE_PHRASES,
        *(re.sub(r"\\.|\{.*?}|\W", " ", rule.pattern) for rule in SIGNATURES),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fragments,
        *(" ".join(rng.sample(fragments[:30], 3)) for _ in range(100)),
        "cc cc by by cc by",
    ]
    results = scan_licenses(
        create_documents_df(spark, [*enumerate(texts), (0, texts[0])])
    ).collect()
    assert len(results) == len(texts) + 1
    for row in results:
        words = split_normalised_words(texts[row.doc_id])
        base_matches = {
            pos: label
            for pos in range(len(words))
            for phrase, label in BASE_PHRASES.items()
            if words[pos : pos + len(phrase.split())] == phrase.split()
        }
        expected_stats = (
            len(words),
            len(base_matches),
            min(base_matches, default=None),
            max(base_matches, default=None),
        )
        assert (
            row.n_words,
            row.n_base,
            row.first_word,
            row.last_word,
        ) == expected_stats
        assert row.detections == detections(words), texts[row.doc_id]
        assert row.base_labels == ",".join(sorted(set(base_matches.values())))
        assert row.labels == ",".join(
            sorted({*base_matches.values(), *(match.label for match in row.detections)})
        )
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_finds_all_notices_in_long_text_with_downstream_filter(spark):
    result_df = scan_licenses(
        create_documents_df(spark, [(1, "MIT license " * 20_000)])
    ).where("score > 0.5")
    assert result_df.selectExpr(
        "n_base", "last_word", "size(detections)"
    ).collect() == [(20_000, 39_998, 20_000)]


def test_plan_has_no_python_udf_or_shuffle(spark, capsys):
    result_df = scan_licenses(create_documents_df(spark, []))
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)
    assert result_df.collect() == []
