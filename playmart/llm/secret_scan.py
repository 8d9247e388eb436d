"""Find and redact credentials using regular expressions, prefiltered by a trigram index.

Each rule's pattern runs only on its candidate documents from the index. A rule with no required
trigram scans every document. Only built-in Spark functions run on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    length,
    lit,
    regexp_extract,
    struct,
    transform,
    xxhash64,
)

from playmart.llm import spans, trigrams
from playmart.llm.documents import wrap_documents
from playmart.operators.joins import LookupTable


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret.

    Attributes:
        pattern: A regular expression with the same semantics in Java and Python. The secret's span
            is the whole match.
        group, min_length: A match is dropped if capture group `group` is shorter than `min_length`.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    def __post_init__(self):
        if trigrams.min_match_length(self.pattern) == 0:
            raise ValueError(f"The pattern for {self.kind} can match the empty string")

    def find(self, text: Column) -> Column:
        """Return the `kind`, `start` and `end` of each secret this rule matches in a text."""
        matches = spans.find_matches(text, self.pattern)
        if self.min_length:
            matches = F.filter(matches, self._is_long_enough)
        kind = lit(self.kind).alias("kind")
        return transform(
            matches,
            lambda match: struct(
                kind, match["start"].alias("start"), match["end"].alias("end")
            ),
        )

    def _is_long_enough(self, match: Column) -> Column:
        group = regexp_extract(match["value"], self.pattern, self.group)
        return length(group) >= self.min_length


# Generic secrets: assignments to credential-like names, access key ids and long hex strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# The published formats of common credentials.
FORMAT_RULES = (
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("gitlab", r"glpat-[A-Za-z0-9_-]{20,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"(?<![a-z])[a-z]{2,16}://[^\s:/@]++:[^\s/@]++@"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]+-----)?",
    ),
)
RULES = GENERIC_RULES + FORMAT_RULES


def index_documents(
    docs: DataFrame, rules: Sequence[SecretRule] | None = None
) -> DataFrame:
    """Build postings for the trigrams that `rules` require, or for all trigrams if omitted."""
    queries = _build_selective_queries(rules or ()).values()
    required_trigrams = {
        trigram for query in queries for clause in query for trigram in clause
    }
    return trigrams.build_postings(
        docs.select(_index_key().alias("key"), "text"), required_trigrams or None
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each row's `doc_id` and `spans` (`kind`, `start`, `end`), sorted by start, then rule.

    Spans of the same kind never overlap; spans of different kinds may. Null or empty text has no
    spans. Each row is scanned independently, regardless of its id. `index` optionally supplies
    precomputed postings from `index_documents`, which must cover all of `docs`.
    """
    rows, secret_spans = _scan(docs.select("doc_id", "text"), rules, index)
    return rows.select("document.doc_id", secret_spans.alias("spans"))


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = "[REDACTED]"
) -> DataFrame:
    """Return all rows with each secret replaced by `mask`. Texts without secrets are unchanged."""
    rows, secret_spans = _scan(docs, rules, index=None)
    document = col("document")
    redacted_text = spans.replace_spans(
        document["text"], secret_spans, lambda _: lit(mask)
    )
    return rows.select(
        *(
            (redacted_text if c == "text" else document[c]).alias(c)
            for c in docs.columns
        )
    )


def _index_key() -> Column:
    """Hash the text so duplicates share postings. A hash collision only adds a candidate."""
    return xxhash64("text")


def _build_selective_queries(rules: Sequence[SecretRule]) -> dict[str, trigrams.Query]:
    queries = {rule.kind: trigrams.build_trigram_query(rule.pattern) for rule in rules}
    if len(queries) < len(rules):
        raise ValueError("Each rule needs a kind of its own")
    return {
        kind: query for kind, query in queries.items() if query != trigrams.MATCH_ALL
    }


def _scan(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> tuple[DataFrame, Column]:
    """Return the wrapped documents and a column expression for their secret spans."""
    rows = wrap_documents(docs, key=_index_key())
    queries = _build_selective_queries(rules)
    if queries:
        index = index_documents(docs, rules) if index is None else index
        rows = LookupTable.of(trigrams.find_candidates(index, queries), ["key"]).add_to(
            rows
        )

    def apply_rule(rule: SecretRule) -> Column:
        is_candidate = (
            array_contains("rules", rule.kind) if rule.kind in queries else lit(True)
        )
        return spans.array_or_empty(is_candidate, rule.find(col("document.text")))

    return rows, spans.sort_spans(concat(*map(apply_rule, rules)))
