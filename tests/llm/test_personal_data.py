"""Test PII spans against reference regexes and disclosure against manual counts. All data is fake."""

import hashlib
import math
import random
import re

import pytest

from playmart.llm import jobs, personal_data
from playmart.llm.personal_data import (
    EntityRule,
    SanitisationPolicy,
    find_disclosing_terms,
    sanitise,
)
from tests.llm import brute_force
from tests.llm.support import (
    collect_by_id,
    make_documents,
    random_text,
    random_sequences,
    get_spans,
)
from tests.support import CLUSTER_LIKE_CONF, get_physical_plan, collect_rows, settings

EMAIL_ADDRESS = "someone@example.com"


def corpus():
    """Return texts where a name, village, postcode and case number occur only with one email."""
    pii_texts = [
        f"{random_text(n, 3)} ask Zelnor of Ashby 90417 case 5581 at {EMAIL_ADDRESS}"
        for n in range(4)
    ]
    background_texts = [
        f"{random_text(n, 9)} ask of case at Lowshire {90000 + n}"
        for n in range(10, 70)
    ]
    return [*pii_texts, *background_texts]


def test_entity_spans_match_reference_regexes(spark):
    fragments = [
        *"@.+- (1é😀\n",
        "a@b.c",
        "_x",
        "10.0.",
        "0255",
        "256",
        "4111 1111 ",
        "11111111",
    ]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        *random_sequences(3, [*fragments, "000000", "+1 (555) "], 4000),
    ]
    rules = brute_force.PERSONAL_DATA_RULES
    expected = {n: brute_force.spans(text, rules) for n, text in enumerate(texts)}
    assert {span[0] for spans in expected.values() for span in spans} == set(rules)
    rows = collect_by_id(sanitise(make_documents(spark, texts)))
    actual = {n: get_spans(row, "kind", "start", "end") for n, row in rows.items()}
    assert {
        n: [s for s in spans if s[0] in rules] for n, spans in actual.items()
    } == expected


@pytest.mark.parametrize("changes", [{}, CLUSTER_LIKE_CONF])
def test_disclosing_terms_are_generalised_if_safe_otherwise_removed(spark, changes):
    texts = corpus()
    with settings(spark, changes):
        result_df = sanitise(
            make_documents(spark, texts),
            SanitisationPolicy(broader={"ashby": "lowshire"}),
        )
        rows = collect_by_id(result_df)
    expected_suffix = "ask [REMOVED] of lowshire 90*** case [REMOVED] at [EMAIL]"
    assert [rows[n]["text"] for n in range(4)] == [
        f"{random_text(n, 3)} {expected_suffix}" for n in range(4)
    ]
    assert all(
        rows[n]["text"] == texts[n] and not rows[n]["spans"]
        for n in range(4, len(texts))
    )
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(result_df))


def test_disclosure_is_mutual_information_over_information_content(spark):
    docs = make_documents(spark, [*corpus(), "Zelnor elsewhere", EMAIL_ADDRESS.upper()])
    expected = math.log(4 * 66 / (5 * 5)) / math.log(66 / 5)
    scores = dict(collect_rows(find_disclosing_terms(docs), "term", "disclosure"))
    assert scores["zelnor"] == pytest.approx(expected) and scores[
        "ashby"
    ] == pytest.approx(1)
    above_threshold_df = find_disclosing_terms(
        docs, SanitisationPolicy(max_disclosure=expected + 0.01)
    )
    assert ("zelnor",) not in collect_rows(above_threshold_df, "term")


def test_removes_name_far_from_email_address(spark):
    bodies = [
        f"{random_text(n, 300)} desk{n}@host{n}.test{n} {random_text(n + 50, 300)}"
        for n in range(10)
    ]
    texts = [*(f"Zelnor {body} {EMAIL_ADDRESS}" for body in bodies), *corpus()[4:]]
    rows = collect_by_id(sanitise(make_documents(spark, texts)))
    for n in range(10):
        assert (
            rows[n]["text"]
            == f"[REMOVED] {random_text(n, 300)} [EMAIL] {random_text(n + 50, 300)} [EMAIL]"
        )
        assert get_spans(rows[n], "kind") == [("term",), ("email",), ("email",)]


def test_pruning_preserves_all_pairs_found_by_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [*(f"u{n}@h.test" for n in range(12)), *(f"w{n}" for n in range(40))]
    weights = [1 / (1 + n % 12) for n in range(len(vocabulary))]
    texts = [" ".join(rng.choices(vocabulary, weights, k=6)) for _ in range(150)]
    texts += texts[:30] * 2
    terms_by_text = {text: set(re.findall(r"\w+", text)) for text in texts}
    expected = {}
    for entity in vocabulary[:12]:
        entity_texts = [text for text in texts if entity in text.split()]
        for term in set().union(*terms_by_text.values()):
            cooccurrences = [
                text for text in entity_texts if term in terms_by_text[text]
            ]
            if len(set(cooccurrences)) >= 3:
                conditional_prob = len(cooccurrences) / sum(
                    term in terms_by_text[text] for text in texts
                )
                score = 1 + math.log(conditional_prob) / math.log(
                    len(texts) / len(entity_texts)
                )
                expected[f"email:{entity}", term] = score
    result_df = find_disclosing_terms(
        make_documents(spark, texts), SanitisationPolicy(max_disclosure=0.3)
    )
    scores = {(entity, term): score for entity, term, score, _ in result_df.collect()}
    assert 20 < len(scores) < len(expected)
    assert scores == pytest.approx(
        {pair: s for pair, s in expected.items() if s >= 0.3}
    )


def test_repeated_contact_list_avoids_cross_product_of_emails_and_names(spark):
    contact_list = " ".join(f"name{n} user{n}@example.com" for n in range(5000))
    texts = [*(f"issue{n} {contact_list}" for n in range(3)), *corpus()[4:]]
    sanitised_text = collect_by_id(sanitise(make_documents(spark, texts)))[0]["text"]
    assert sanitised_text == "issue0" + " [REMOVED] [EMAIL]" * 5000


def test_duplicate_texts_do_not_count_towards_minimum_support(spark):
    texts = [*[corpus()[0]] * 50, *corpus()[4:]]
    assert find_disclosing_terms(make_documents(spark, texts)).isEmpty()


@pytest.mark.parametrize("changes", [{}, CLUSTER_LIKE_CONF])
def test_frequent_entity_avoids_cross_product_of_texts_and_terms(
    spark, monkeypatch, changes
):
    pii_texts = [
        f"page{n} by author{n // 3} write to {EMAIL_ADDRESS}" for n in range(600)
    ]
    texts = [*pii_texts, *(f"page{n} by nobody write to" for n in range(600, 1800))]
    pair_counts = []
    original_exposures = personal_data._exposures

    def exposures_spy(*args):
        pairs_df = original_exposures(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(personal_data, "_exposures", exposures_spy)
    with settings(spark, changes):
        rows = collect_by_id(sanitise(make_documents(spark, texts)))
    sanitised_texts = [f"page{n} by [REMOVED] write to [EMAIL]" for n in range(600)]
    assert [rows[n]["text"] for n in range(1800)] == [*sanitised_texts, *texts[600:]]
    assert pair_counts == [600]


def test_keeps_term_next_to_unrelated_entity(spark):
    other_entity_texts = [
        f"{random_text(n, 3)} ask Quorvin at other@example.com" for n in range(80, 90)
    ]
    texts = [*corpus(), *other_entity_texts, "ask Zelnor at other@example.com"]
    rows = collect_by_id(sanitise(make_documents(spark, texts)))
    assert (
        "Zelnor" not in rows[0]["text"]
        and "Quorvin" not in rows[len(texts) - 2]["text"]
    )
    assert rows[len(texts) - 1]["text"] == "ask Zelnor at [EMAIL]"


def test_custom_entity_rule_redacts_names(spark):
    policy = SanitisationPolicy(rules=[EntityRule("name", r"\bZelnor\b")])
    sanitised_text = collect_by_id(sanitise(make_documents(spark, corpus()), policy))[
        0
    ]["text"]
    expected_suffix = (
        "ask [NAME] of [REMOVED] 90*** case [REMOVED] at [REMOVED]@[REMOVED].[REMOVED]"
    )
    assert sanitised_text == f"{random_text(0, 3)} {expected_suffix}"


def test_handles_long_character_runs_and_many_entities(spark):
    many_emails = " ".join(f"é user{n}@example.com" for n in range(20_000))
    long_runs = ["a" * 10**6 + " @", "1" * 10**6, "1 " * 300_000, "+1" + "(" * 10**6]
    rows = collect_by_id(
        sanitise(
            make_documents(spark, [many_emails, "a@b" + ".c" * 200_000, *long_runs])
        )
    )
    expected = [" ".join(["é [EMAIL]"] * 20_000), "[EMAIL]", *long_runs]
    assert [rows[n]["text"] for n in range(6)] == expected


def test_report_handles_duplicates_null_ids_and_empty_input(spark):
    docs = make_documents(spark, ["1.2.3.4@a.b", "1.2.3.4@a.b", None], [1, 1, None])
    spans = "email:0:11,ip:0:7"
    matched_row = (1, 1, 1, 0, 0, hashlib.sha256(spans.encode()).hexdigest(), spans)
    unmatched_row = (None, 0, 0, 0, 0, hashlib.sha256().hexdigest(), "")
    assert collect_rows(jobs.personal_data_report(spark, lambda _: docs)) == [
        unmatched_row,
        matched_row,
        matched_row,
    ]
    assert jobs.personal_data_report(spark, lambda _: docs.limit(0)).isEmpty()
