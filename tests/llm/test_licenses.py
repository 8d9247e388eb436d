"""Test the indexed license scan against a brute-force search, and the key phrase matching rules."""

import pytest

from playmart.llm import jobs
from playmart.llm.license_templates import TEMPLATES, LicenseTemplate
from playmart.llm.licenses import scan_licenses
from tests.llm import brute_force
from tests.llm.support import (
    collect_by_id,
    make_documents,
    random_text,
    random_sequences,
)
from tests.support import collect_rows


def test_license_report_matches_brute_force(spark):
    fragments = [
        "under the ",
        "MIT License",
        "Apache-License, ",
        "version 2",
        "cc ",
        "CC BY-NC",
    ]
    fragments += ["by_", " ", ".", "\n", "é", "\u00a0", "0", "nc "]
    texts = [
        None,
        "",
        "cc by",
        "nc",
        *random_sequences(4, fragments, 4000),
        "cc by nc " * 60_000,
    ]
    rows = collect_by_id(
        jobs.license_report(spark, lambda _: make_documents(spark, texts))
    )
    for doc_id, text in enumerate(texts):
        num_words, mentions = brute_force.find_license_mentions(text)
        starts = [start for start, _ in mentions]
        labels = sorted({label for _, label in mentions})
        expected = [
            num_words,
            len(mentions),
            min(starts, default=None),
            max(starts, default=None),
        ]
        assert list(rows[doc_id].values())[1:6] == [*expected, ",".join(labels)]
    assert {"mit", "apache-2", "cc-by-nc"} <= {
        row["base_labels"] for row in rows.values()
    }


def test_each_template_matches_its_own_text_in_code_comment(spark):
    license_texts = [t.text.replace("{{", "").replace("}}", "") for t in TEMPLATES]
    texts = [
        f"{random_text(1, 50)}\n# " + text.upper().replace(" ", "\n# ")
        for text in license_texts
    ]
    for doc_id, row in collect_by_id(
        scan_licenses(make_documents(spark, texts))
    ).items():
        assert {match["label"] for match in row["matches"]} == {TEMPLATES[doc_id].label}
        assert (doc_id, 1.0) in [
            (match["template"], match["score"]) for match in row["matches"]
        ]


def test_match_requires_all_key_phrases_in_order_within_slack(spark):
    template = LicenseTemplate(
        "made-up", "you may {{copy this work}} and sublet {{without fee}}"
    )
    texts = [
        "so you may copy this work and sublet without fee",
        "you may copy this work or sublet without fee",
        "you may copy this work and lend without fee",
        "you may copy this work and sublet it twice without fee",
        "you may copy this work and sublet it twice more without fee",
        "you may copy that work and sublet without fee",
        "without fee you may copy this work and",
        "without fee",
        *["and"] * 50,
    ]
    docs = make_documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    rows = collect_by_id(scan_licenses(docs, [template], slack=2))
    matches = {n: row["matches"][0] for n, row in rows.items() if row["matches"]}
    spans = {n: (match["start"], match["end"]) for n, match in matches.items()}
    assert spans == {0: (3, 10), 1: (2, 9), 2: (2, 9), 3: (2, 11)}
    assert 1 == matches[0]["score"] > matches[1]["score"] > matches[2]["score"] > 0


def test_report_handles_extra_labels_duplicates_null_ids_and_empty_input(spark):
    text = "All rights reserved, except under the MIT license."
    docs = make_documents(spark, [text, text, None], [1, 1, None])
    matched_row = (1, 8, 1, 4, 4, "mit", "all-rights-reserved,mit", 1.0)
    unmatched_row = (None, 0, 0, None, None, "", "", 0.0)
    assert collect_rows(jobs.license_report(spark, lambda _: docs)) == [
        unmatched_row,
        matched_row,
        matched_row,
    ]
    assert jobs.license_report(spark, lambda _: docs.limit(0)).isEmpty()


def test_rejects_template_without_key_phrases(spark):
    with pytest.raises(ValueError, match="key phrases"):
        scan_licenses(
            make_documents(spark, []), [LicenseTemplate("loose", "no braces")]
        )
