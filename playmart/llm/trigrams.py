"""An inverted trigram index and query builder for prefiltering regex searches.

A text can only match a pattern if it contains certain trigrams (Cox, "Regular Expression Matching
with a Trigram Index", 2012). Trigrams are lowercase ASCII, so one index serves all patterns.
"""

import re
from collections.abc import Iterable, Mapping
from itertools import groupby
from re import _constants as regex_nodes
from re import _parser as regex_parser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    bit_count,
    bit_or,
    broadcast,
    collect_set,
    explode,
    lit,
    lower,
    regexp_extract_all,
)

# An OR of alternatives, each a set of required trigrams. An empty alternative always matches.
Query = frozenset[frozenset[str]]
MATCH_ALL: Query = frozenset([frozenset()])

# Queries exceeding these limits are relaxed, which adds candidates but never drops a match.
_MAX_ALTERNATIVES = 16
_MAX_CHAR_CLASS_SIZE = 6
_MAX_TRIGRAMS = 62

_REPEAT_OPCODES = (
    regex_nodes.MAX_REPEAT,
    regex_nodes.MIN_REPEAT,
    regex_nodes.POSSESSIVE_REPEAT,
)
_ZERO_WIDTH_OPCODES = (regex_nodes.AT, regex_nodes.ASSERT, regex_nodes.ASSERT_NOT)


def build_trigram_query(pattern: str) -> Query:
    """Return a query that every matching text satisfies, or `MATCH_ALL` if no trigram is required."""
    return _analyse_sequence(regex_parser.parse(pattern))[1]


def min_match_length(pattern: str) -> int:
    """Return the pattern's minimum match length in characters."""
    return regex_parser.parse(pattern).getwidth()[0]


def build_postings(
    texts: DataFrame, vocabulary: Iterable[str] | None = None
) -> DataFrame:
    """Build (`trigram`, `key`) postings from (`key`, `text`) rows.

    If `vocabulary` is omitted, all trigrams are indexed so the index can be stored for future rules.
    """
    trigram_pattern = (
        r"\p{ASCII}{3}"
        if vocabulary is None
        else _build_trie_pattern(sorted(set(vocabulary)))
    )
    trigrams = array_distinct(
        regexp_extract_all("text", lit(f"(?i)(?=({trigram_pattern}))"), 1)
    )
    postings = texts.select(explode(trigrams).alias("trigram"), "key")
    return postings.withColumn("trigram", lower("trigram"))


def find_candidates(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each `key` that satisfies at least one query, with the matching query names in `rules`.

    Postings are intersected with a bitmask: each trigram in an alternative is assigned a bit, and
    a key matches when all bits are set.
    """
    terms = [
        {
            "trigram": trigram,
            "rule": rule,
            "option": option,
            "bit": 1 << bit,
            "size": len(required),
        }
        for rule, query in queries.items()
        for option, required in enumerate(sorted(alt)[:_MAX_TRIGRAMS] for alt in query)
        for bit, trigram in enumerate(required)
    ]
    terms_df = index.sparkSession.createDataFrame(pa.Table.from_pylist(terms))
    return (
        index.join(broadcast(terms_df), "trigram")
        .groupBy("key", "rule", "option", "size")
        .agg(bit_count(bit_or("bit")).alias("found"))
        .filter("found = size")
        .groupBy("key")
        .agg(collect_set("rule").alias("rules"))
    )


def _build_trie_pattern(words: list[str]) -> str:
    """Build a regex from sorted, equal-length words that tests each shared prefix only once."""
    if words == [""]:
        return ""
    branches = [
        re.escape(first_char) + _build_trie_pattern([word[1:] for word in group])
        for first_char, group in groupby(words, key=lambda word: word[0])
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


def _analyse_sequence(nodes: Iterable[tuple]) -> tuple[set[str] | None, Query]:
    """Return a node sequence's exact match set (None if unknown or too large) and its query."""
    strings, query, is_exact = {""}, MATCH_ALL, True
    for node in nodes:
        suffixes, node_query = _analyse_node(*node)
        if suffixes is not None and len(strings) * len(suffixes) <= _MAX_ALTERNATIVES:
            strings = {string + suffix for string in strings for suffix in suffixes}
        else:
            query = _and_queries(
                _and_queries(query, _query_from_strings(strings)), node_query
            )
            strings, is_exact = suffixes or {""}, False
    return (strings if is_exact else None), _and_queries(
        query, _query_from_strings(strings)
    )


def _analyse_node(opcode: object, argument) -> tuple[set[str] | None, Query]:
    if opcode is regex_nodes.LITERAL:
        return _expand_char_class([(opcode, argument)]), MATCH_ALL
    if opcode is regex_nodes.IN:
        return _expand_char_class(argument), MATCH_ALL
    if opcode in _ZERO_WIDTH_OPCODES:
        return {""}, MATCH_ALL
    if opcode is regex_nodes.SUBPATTERN:
        return _analyse_sequence(argument[-1])
    if opcode is regex_nodes.BRANCH:
        strings, queries = zip(*map(_analyse_sequence, argument[1]))
        exact_strings = None if None in strings else set().union(*strings)
        return exact_strings, _simplify_query(frozenset().union(*queries))
    if opcode in _REPEAT_OPCODES:
        min_repeats, max_repeats, body = argument
        if min_repeats == 0:
            strings = _analyse_sequence(body)[0]
            return (strings | {""} if strings and max_repeats == 1 else None), MATCH_ALL
        strings, query = _analyse_sequence(list(body) * min(min_repeats, 3))
        return (strings if min_repeats == max_repeats <= 3 else None), query
    return None, MATCH_ALL


def _expand_char_class(members: list[tuple]) -> set[str] | None:
    codes = set()
    for opcode, value in members:
        if opcode not in (regex_nodes.LITERAL, regex_nodes.RANGE):
            return None
        low, high = value if opcode is regex_nodes.RANGE else (value, value)
        if high > 0x7F:
            return None
        codes.update(range(low, high + 1))
    characters = {chr(code).lower() for code in codes}
    return characters if len(characters) <= _MAX_CHAR_CLASS_SIZE else None


def _query_from_strings(strings: set[str]) -> Query:
    return _simplify_query(
        {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
    )


def _and_queries(left: Query, right: Query) -> Query:
    product = _simplify_query(
        {left_alt | right_alt for left_alt in left for right_alt in right}
    )
    if len(product) <= max(_MAX_ALTERNATIVES, len(left), len(right)):
        return product
    return max(left, right, key=lambda query: min(map(len, query)))


def _simplify_query(alternatives: Iterable[frozenset[str]]) -> Query:
    """Drop redundant alternatives that are strict supersets of another."""
    return frozenset(
        alt for alt in alternatives if not any(other < alt for other in alternatives)
    )
