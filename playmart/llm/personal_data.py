"""Redact personal data (PII) and the terms that could re-identify it.

Regular expressions detect protected entities such as addresses and card numbers. Redacting an
entity c is not enough if a term t in the same text identifies it. Document frequencies give

    IC(c) = -log p(c)        and        PMI(c; t) = log(p(c, t) / (p(c) p(t))),

and t discloses c if PMI reaches a set fraction of IC (Sánchez and Batet, JASIST 2016).
A disclosing term is generalised if its broader term does not disclose c, and removed otherwise.
Only built-in Spark functions run on the executors.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    create_map,
    explode,
    forall,
    inline,
    isnotnull,
    isnull,
    least,
    left,
    length,
    lit,
    log,
    lower,
    ltrim,
    map_from_entries,
    max_by,
    regexp_extract_all,
    regexp_replace,
    reverse,
    rpad,
    size,
    split,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from playmart.llm import spans
from playmart.llm.documents import text_digest
from playmart.operators.joins import LookupTable, lookup_join
from playmart.scratch import materialize

TERM_KIND = "term"
REMOVED = "[REMOVED]"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (1 + position % 2)
        return when(product > 9, product - 9).otherwise(product)

    reversed_digits = reverse(regexp_extract_all(value, lit("[0-9]"), 0))
    luhn_sum = aggregate(
        transform(reversed_digits, apply_luhn_weight), lit(0), lambda acc, x: acc + x
    )
    return length(_extract_digits(value)).between(12, 19) & (luhn_sum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


@dataclass(frozen=True)
class EntityRule:
    """Detection rule for one kind of protected entity.

    Attributes:
        pattern: A Java regular expression that cannot match the empty string.
        is_valid: Validates a match. Invalid matches are dropped without retrying their substrings.
        normalise: Maps different spellings of an entity to one canonical form.
        needs: A substring of every match, used as a prefilter so most documents skip the regex.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = isnotnull
    normalise: Callable[[Column], Column] = lower
    needs: str = ""

    def find(self, text: Column) -> Column:
        """Return the valid matches in a text, in the format of `spans.find_matches`."""
        matches = spans.find_matches(text, self.pattern)
        valid_matches = F.filter(matches, lambda match: self.is_valid(match["value"]))
        return spans.array_or_empty(text.contains(self.needs), valid_matches)


# Matches are anchored to the start of a character run or the end of the previous match, and
# quantifiers are possessive. This avoids quadratic time on long runs without changing the matches.
ENTITY_RULES = (
    EntityRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
    ),
    EntityRule("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    EntityRule("card", r"[0-9](?:[ -]?[0-9]){11,}+", _is_card_number, _extract_digits),
    EntityRule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone_number,
        _extract_digits,
        needs="+",
    ),
)


@dataclass(frozen=True)
class SanitisationPolicy:
    """The entities to protect and the thresholds at which a term discloses them.

    Attributes:
        rules: Detection rules for protected entities. A list of names can also be a rule.
        max_disclosure: A term discloses an entity if PMI(c; t) reaches this fraction of IC(c).
        min_texts: Minimum number of distinct texts in which the two must co-occur. A word seen in
            one text trivially predicts everything else in it, and duplicates add no evidence.
        broader: Maps lower-case terms to broader ones, such as a town to its region. Numbers of
            four or more digits need no entry: all but their first two digits are masked.
    """

    rules: Sequence[EntityRule] = ENTITY_RULES
    max_disclosure: float = 0.9
    min_texts: int = 3
    broader: Mapping[str, str] = field(default_factory=dict)

    def generalise(self, term: Column) -> Column:
        """Return the broader term, or null if there is none."""
        is_number = (length(term) >= 4) & (ltrim(term, lit("0123456789")) == "")
        masked = when(is_number, rpad(left(term, lit(2)), length(term), lit("*")))
        if not self.broader:
            return masked
        broader_map = create_map(
            *(lit(text) for pair in self.broader.items() for text in pair)
        )
        return coalesce(try_element_at(broader_map, term), masked)

    def terms(self, text: Column) -> Column:
        """Return the distinct lower-case terms of a text, plus their generalisations."""
        words = array_distinct(regexp_extract_all(text, lit(_TERM_PATTERN), 0))
        return spans.let(
            transform(words, lambda word: lower(word)),
            lambda terms: array_union(
                terms,
                array_compact(transform(terms, lambda term: self.generalise(term))),
            ),
        )


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return `doc_id`, `spans` and the sanitised `text` for each row.

    Spans have `kind`, `start`, `end` and `replacement`, and are ordered by start and then by rule,
    with the kind "term" last. A disclosing term is replaced throughout each text that mentions its
    entity, so texts without entities are unchanged. Words inside an entity are redacted with it and
    get no separate span. Null text stays null and has no spans. Every row contributes to the
    statistics and produces one output row, regardless of its id.
    """
    mentions = _find_entity_mentions(docs, policy)
    disclosures = materialize(_find_disclosures(docs, mentions, policy))
    replacements_by_digest = (
        _exposures(docs, mentions, disclosures, policy)
        .groupBy("digest", "term")
        .agg(max_by("replacement", col("replacement") == REMOVED).alias("replacement"))
        .groupBy("digest")
        .agg(
            map_from_entries(collect_list(struct("term", "replacement"))).alias("risky")
        )
    )
    rows = docs.select("doc_id", "text", text_digest().alias("digest"))
    rows = LookupTable.of(replacements_by_digest, ["digest"]).add_to(rows)

    text = col("text")
    span_arrays = [
        _matches_to_spans(
            rule.find(text), rule.kind, lambda _, r=rule: lit(f"[{r.kind.upper()}]")
        )
        for rule in policy.rules
    ]
    words = spans.array_or_empty(
        isnotnull("risky"), _extract_unredacted_words(text, policy)
    )
    span_arrays.append(
        _matches_to_spans(
            words, TERM_KIND, lambda word: try_element_at("risky", lower(word))
        )
    )
    annotated = rows.select(
        "doc_id", spans.sort_spans(concat(*span_arrays)).alias("spans"), "text"
    )
    sanitised_text = spans.replace_spans(
        text, col("spans"), lambda span: span["replacement"]
    )
    return annotated.withColumn("text", sanitised_text)


def find_disclosing_terms(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return each `entity` and disclosing `term`, with `disclosure` (PMI / IC) and `replacement`."""
    mentions = _find_entity_mentions(docs, policy)
    cohort_entities = mentions.select("cohort", "entity").distinct()
    disclosures = lookup_join(
        _find_disclosures(docs, mentions, policy), cohort_entities, ["cohort"], "inner"
    )
    return disclosures.select("entity", "term", "disclosure", "replacement")


def _matches_to_spans(
    matches: Column, kind: str, replace: Callable[[Column], Column]
) -> Column:
    """Convert matches to spans, dropping those whose replacement is null."""

    def to_span(match: Column) -> Column:
        bounds = (match[name].alias(name) for name in ("start", "end"))
        replacement = replace(match["value"]).alias("replacement")
        return struct(lit(kind).alias("kind"), *bounds, replacement)

    return F.filter(
        transform(matches, to_span), lambda span: span["replacement"].isNotNull()
    )


def _extract_unredacted_words(text: Column, policy: SanitisationPolicy) -> Column:
    """Return the words of a text that are not covered by an entity span."""
    entities = concat(*(rule.find(text) for rule in policy.rules))
    return spans.drop_covered_spans(spans.find_matches(text, _TERM_PATTERN), entities)


def _find_entity_mentions(docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return one row per text `digest` and `entity`, for entities in at least `min_texts` texts.

    `copies` counts rows with the text and `with_entity` counts rows with the entity. Entities in
    exactly the same texts, such as addresses on a mailing list, have the same disclosing terms, so
    they share a `cohort` that is scored once.
    """

    def extract_entities(rule: EntityRule) -> Column:
        return transform(
            rule.find(col("text")),
            lambda match: concat(lit(f"{rule.kind}:"), rule.normalise(match["value"])),
        )

    def with_digest(entities: Column) -> Column:
        record = struct(text_digest().alias("digest"), entities.alias("found"))
        return spans.array_or_empty(size(entities) > 0, array(record))

    all_entities = array_distinct(concat(*map(extract_entities, policy.rules)))
    docs_with_entities = docs.select(inline(spans.let(all_entities, with_digest)))
    mentions = materialize(
        docs_with_entities.select("digest", explode("found").alias("entity"))
        .groupBy("digest", "entity")
        .agg(count("*").alias("copies"))
    )
    cohort_hashes = (bit_xor(xxhash64(lit(seed), "digest")) for seed in (0, 1))
    entity_stats = mentions.groupBy("entity").agg(
        concat_ws(":", *cohort_hashes).alias("cohort"),
        F.sum("copies").alias("with_entity"),
        count("*").alias("texts"),
    )
    frequent_entities = entity_stats.filter(col("texts") >= policy.min_texts).drop(
        "texts"
    )
    return materialize(lookup_join(mentions, frequent_entities, ["entity"], "inner"))


def _get_texts_with_mentions(docs: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return the `digest` and `text` of each row whose digest appears in `mentions`."""
    digest_lookup = LookupTable.of(mentions.select("digest").distinct(), ["digest"])
    return digest_lookup.matching(docs.select(text_digest().alias("digest"), "text"))


def _find_disclosures(
    docs: DataFrame, mentions: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Score each `cohort` against every `term` in its texts, and keep the disclosing pairs.

    A pair is pruned early only if it cannot qualify: its term occurs in too few texts with an
    entity, or is so frequent that it would miss the threshold even if every cohort text had it.
    """
    num_docs = docs.count()

    def compute_disclosure(cooccurrences: Column) -> Column:
        information_content = log(num_docs / col("with_entity"))
        pmi = information_content + log(
            least(cooccurrences / col("with_term"), lit(1.0))
        )
        return try_divide(pmi, information_content)

    term = explode(policy.terms(col("text"))).alias("term")
    text_terms = materialize(
        _get_texts_with_mentions(docs, mentions).select("digest", term).distinct()
    )
    frequent_terms = (
        text_terms.groupBy("term").count().filter(col("count") >= policy.min_texts)
    )
    occurrences = LookupTable.of(frequent_terms.select("term"), ["term"]).matching(
        docs.select(term)
    )
    term_counts = occurrences.groupBy("term").agg(count("*").alias("with_term"))
    candidates = LookupTable.of(term_counts, ["term"]).paired_with(text_terms)
    disclosures = materialize(
        lookup_join(candidates, mentions.drop("entity").distinct(), ["digest"], "inner")
        .filter(compute_disclosure(col("with_entity")) >= policy.max_disclosure)
        .groupBy("cohort", "term", "with_entity", "with_term")
        .agg(F.sum("copies").alias("together"), count("*").alias("texts"))
        .filter(col("texts") >= policy.min_texts)
        .select(
            "cohort", "term", compute_disclosure(col("together")).alias("disclosure")
        )
        .filter(col("disclosure") >= policy.max_disclosure)
    )

    generalised = disclosures.withColumn("broader", policy.generalise(col("term")))
    unsafe_terms = disclosures.selectExpr("cohort", "term AS broader", "true AS unsafe")
    replacement = coalesce(when(isnull("unsafe"), col("broader")), lit(REMOVED))
    flagged = lookup_join(generalised, unsafe_terms, ["cohort", "broader"])
    return flagged.select(*disclosures.columns, replacement.alias("replacement"))


def _exposures(
    docs: DataFrame, mentions: DataFrame, risky: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Join each text's `digest` to the `risky` rows matching its cohorts and unredacted terms.

    Joining on term first limits fan-out. A frequent entity, such as an address in a footer, can
    have any number of disclosing terms, but a term only discloses entities that appear in a large
    fraction of the texts containing it.
    """
    mentions = lookup_join(
        mentions, risky.select("cohort").distinct(), ["cohort"], "left_semi"
    )
    unredacted_terms = transform(
        _extract_unredacted_words(col("text"), policy),
        lambda word: lower(word["value"]),
    )
    term = explode(array_distinct(unredacted_terms)).alias("term")
    text_terms = _get_texts_with_mentions(docs, mentions).select("digest", term)
    candidates = (
        LookupTable.of(risky.drop("disclosure"), ["term"])
        .paired_with(text_terms)
        .distinct()
    )
    return lookup_join(
        candidates,
        mentions.select("digest", "cohort"),
        ["digest", "cohort"],
        "left_semi",
    )
