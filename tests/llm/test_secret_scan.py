"""Test the trigram-indexed secret scan against reference regexes. All credentials are fake."""

import hashlib
import random
import re

import pytest

from playmart.llm import jobs
from playmart.llm.secret_scan import (
    FORMAT_RULES,
    GENERIC_RULES,
    SecretRule,
    find_secrets,
    index_documents,
    redact_secrets,
)
from playmart.llm.trigrams import MATCH_ALL, find_candidates, build_trigram_query
from tests.llm import brute_force
from tests.llm.support import (
    assert_preserves_columns,
    collect_by_id,
    make_documents,
    random_text,
    random_sequences,
    get_spans,
)
from tests.support import CLUSTER_LIKE_CONF, get_physical_plan, collect_rows, settings

FAKE_SECRETS = {
    "github": "ghp_" + "X" * 36,
    "gitlab": "glpat-" + "X" * 20,
    "slack": "xoxb-" + "X" * 12,
    "stripe": "sk_live_" + "X" * 24,
    "google": "AIza" + "X" * 35,
    "jwt": ".".join(["eyJ" + "X" * 9] * 3),
    "url_password": "https://nobody:nothing@",
    "private_key": "-----BEGIN FAKE PRIVATE KEY-----\nXXXX\n-----END FAKE PRIVATE KEY-----",
}


def collect_spans_by_id(df):
    return {
        n: get_spans(row, "kind", "start", "end")
        for n, row in collect_by_id(df).items()
    }


def random_pattern(rng, depth=3):
    if depth == 0:
        return rng.choice(
            ["a", "b", "ab", "bca", "C", "[ab]", "[^a]", ".", r"\b", "(?!c)"]
        )
    parts = [
        random_pattern(rng, rng.randrange(depth)) for _ in range(rng.randint(2, 3))
    ]
    # Repeat only the innermost groups; nested repetition can cause catastrophic backtracking.
    quantifier = rng.choice(
        ["", "", "", "?", *(["*", "+", "{2}", "{4}", "{1,2}"] * (depth == 1))]
    )
    return f"(?:{rng.choice(['', '', '|']).join(parts)}){quantifier}"


@pytest.mark.parametrize(
    ("pattern", "alternatives"),
    [
        ("AKIA[A-Z0-9]+", ["aki kia"]),
        ("token|api_?key", ["ken oke tok", "api ike key pik", "_ke api i_k key pi_"]),
        ("(ab|cd)=", ["ab=", "cd="]),
        ("abc.*def", ["abc def"]),
        ("(abc)+x", ["abc"]),
        ("(abc)*x", [""]),
        ("abc|de", [""]),
        ("[0-9a-f]{32}", [""]),
    ],
)
def test_builds_trigram_query_from_regex(pattern, alternatives):
    assert build_trigram_query(pattern) == {
        frozenset(clause.split()) for clause in alternatives
    }


def test_trigram_query_has_no_false_negatives():
    rng, num_selective = random.Random(1), 0
    texts = random_sequences(1, ["a", "b", "c", "C", "ab", "bca", " "], 300, longest=7)
    for pattern in (random_pattern(rng) for _ in range(500)):
        query = build_trigram_query(pattern)
        num_selective += query != MATCH_ALL
        for text in texts:
            is_candidate = any(
                all(trigram in text.lower() for trigram in clause) for clause in query
            )
            assert is_candidate or not re.search(pattern, text), (pattern, text)
    assert num_selective > 100


@pytest.mark.parametrize("changes", [{}, CLUSTER_LIKE_CONF])
def test_scan_matches_reference_regexes(spark, changes):
    fragments = [
        "token",
        "toKen=",
        "PassWd: ",
        "api_key",
        "apikey",
        "to\u212aen=",
        "ſecret=",
        "AKIA",
    ]
    fragments += [*" =:'\"\n😀İ", "ABC123", "0123456789abcdef", "deadbeef"]
    texts = [
        None,
        "",
        "token=token = abcdefghij",
        *random_sequences(2, fragments, 3000),
    ]
    expected = {
        n: brute_force.spans(text, brute_force.SECRET_RULES)
        for n, text in enumerate(texts)
    }
    assert {span[0] for spans in expected.values() for span in spans} == set(
        brute_force.SECRET_RULES
    )
    with settings(spark, changes):
        assert (
            collect_spans_by_id(
                find_secrets(make_documents(spark, texts), GENERIC_RULES)
            )
            == expected
        )


def test_detects_known_formats_with_prebuilt_full_trigram_index(spark):
    docs = make_documents(
        spark, [f"é {secret} and so on" for secret in FAKE_SECRETS.values()]
    )
    assert list(FAKE_SECRETS) == [rule.kind for rule in FORMAT_RULES]
    expected = {
        n: [(kind, 2, 2 + len(secret))]
        for n, (kind, secret) in enumerate(FAKE_SECRETS.items())
    }
    assert (
        collect_spans_by_id(find_secrets(docs, index=index_documents(docs))) == expected
    )


def test_indexed_rules_check_only_candidates_and_others_use_full_scan(spark):
    docs = make_documents(
        spark, ["token = " + "f" * 32, "tok oke", "TOKEN", random_text(1, 20, "xyz")]
    )
    candidates_df = find_candidates(
        index_documents(docs, GENERIC_RULES), {"assign": build_trigram_query("token")}
    )
    assert candidates_df.count() == 2
    assert collect_spans_by_id(
        find_secrets(docs, index=index_documents(docs).limit(0))
    )[0] == [("hex", 8, 40)]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    secret_text = f'😀 token = "{"a" * 40}"\ufeff and AKIA{"X" * 16}'
    docs = make_documents(
        spark, [secret_text, secret_text, None, "", "plain"], [1, 1, None, 2, 3]
    )
    redacted_df = redact_secrets(docs)
    masked_row = (1, '😀 [REDACTED]"\ufeff and [REDACTED]')
    expected = [(None, None), masked_row, masked_row, (2, ""), (3, "plain")]
    assert collect_rows(redacted_df, "doc_id", "text") == expected
    assert_preserves_columns(redacted_df, docs)
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(redacted_df))


def test_redacts_long_text_with_many_secrets(spark):
    text = f"é secret={'x' * 9} " * 50_000 + "a" * 10**6
    (row,) = redact_secrets(make_documents(spark, [text]), mask="#").collect()
    assert row.text == "é # " * 50_000 + "#"


def test_report_digest_excludes_format_rule_spans(spark):
    docs = make_documents(spark, [f"token={'a' * 32} {FAKE_SECRETS['slack']}"])
    (row,) = jobs.secret_report(spark, lambda _: docs).collect()
    base_spans = "assign:0:38,hex:6:38"
    assert row[1:] == (
        1,
        0,
        1,
        hashlib.sha256(base_spans.encode()).hexdigest(),
        f"{base_spans},slack:39:56",
    )
    assert jobs.secret_report(spark, lambda _: docs.limit(0)).isEmpty()


def test_rejects_pattern_matching_empty_string():
    with pytest.raises(ValueError, match="empty"):
        SecretRule("anything", "a*")
