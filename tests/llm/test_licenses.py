"""Tests for license signatures on synthetic notices, and base phrases against a naive search."""

import re

import pytest

from millgauge.llm.licenses import (
    Detection,
    LicenseScanner,
    parse_signatures,
    resolve_overlaps,
    scan_licenses,
)
from millgauge.llm.queries import license_findings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    with_conflicting_columns,
    documents,
    read_sample_rows,
    write_corpus,
)

SIGNATURES = parse_signatures()
BASE = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

NOTICES = {
    "SPDX-License-Identifier: Apache-2.0": {"apache-2.0"},
    "under the GNU Lesser General Public Licence, version 2.1": {"lgpl-2.1"},
    "the GNU Affero General Public License": {"agpl"},
    "GNU General Public License as published by the Free Software Foundation; either version 2": {
        "gpl-2.0"
    },
    "Licensed under CC BY-NC-SA 4.0.": {"cc-by-nc-sa-4.0"},
    "a Creative Commons Attribution-NonCommercial licence": {"cc-by-nc"},
    "see https://creativecommons.org/licenses/by-sa/3.0/": {"cc-by-sa"},
    "Either the MIT License or the Apache License, Version 2.0": {"mit", "apache-2.0"},
    "© Exemple. Tous droits réservés.": {"proprietary"},
    "Please submit license fees; der Apache fliegt mit Lizenz": set(),
}


@pytest.mark.parametrize(("notice", "labels"), NOTICES.items())
def test_selects_most_specific_signature(notice, labels):
    detections = LicenseScanner(SIGNATURES).scan(notice.encode())
    assert {
        detection.label for detection in detections if not detection.is_suppressed
    } == labels


def test_keyword_prefilter_has_no_false_negatives():
    unfiltered = LicenseScanner(
        signature._replace(keyword="always") for signature in SIGNATURES
    )
    phrases = [
        re.sub(r"\(\?.*?\)\?|\[c|\]", "", signature.pattern) for signature in SIGNATURES
    ]
    text = " always ".join([*phrases, *NOTICES]).encode()
    detections = LicenseScanner(SIGNATURES).scan(text)
    assert len(SIGNATURES) > 200 and len(detections) > 200
    assert detections == unfiltered.scan(text)


def test_suppresses_overlaps_by_containment_and_priority():
    high_priority = Detection("strong", 2, 0, 4)
    low_priority = Detection("weak", 1, 3, 6)
    nested = Detection("inner", 2, 1, 3)
    same_priority = Detection("peer", 2, 2, 5)
    overlaps_low = Detection("beside", 0, 5, 7)
    resolved = resolve_overlaps(
        [low_priority, nested, same_priority, overlaps_low, high_priority]
    )
    assert [d.label for d in resolved if not d.is_suppressed] == [
        "strong",
        "peer",
        "beside",
    ]


def test_base_phrases_match_naive_search(spark, small_dir, tmp_path):
    texts = (
        [row["text"] for row in read_sample_rows(small_dir, "documents")]
        + EDGE_CASE_TEXTS
        + [*NOTICES]
    )
    texts += [
        "MIT\nlicense_mit-LICENSE é mit licenseé mit licence",
        "x mit license " * 20_000,
    ]
    actual = collect_by_id(
        license_findings(spark, write_corpus(tmp_path, documents=enumerate(texts)))
    )
    for doc_id, text in enumerate(texts):
        words = re.findall(
            r"[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
        )
        matches = {
            start: label
            for phrase, label in BASE.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        bounds = (min(matches, default=None), max(matches, default=None))
        row = actual[doc_id]
        assert row[1:6] == (
            len(words),
            len(matches),
            *bounds,
            ",".join(sorted({*matches.values()})),
        )
        assert {*matches.values()} <= {*row.labels.split(",")}
        assert 0 < row.score <= 1 if row.labels else row.score == 0


def test_output_columns_overwrite_conflicting_input_columns(spark):
    input_df = with_conflicting_columns(
        documents(spark, ["ISC license"] * 2), "labels", "detections"
    )
    assert [row.labels for row in scan_licenses(input_df).collect()] == [["isc"]] * 2
