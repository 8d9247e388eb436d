"""Brute-force reference implementations of the corpus operators."""

import re
import string
from collections import Counter, defaultdict

import numpy as np

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate(_LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def near_duplicates(documents):
    """Cluster by exact Jaccard similarity and return (id, shingle count, component, kept)."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in documents}
    parents = {doc_id: doc_id for doc_id in shingle_sets}
    inverted_index = defaultdict(list)

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for doc_id, doc_shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            other_id for shingle in doc_shingles for other_id in inverted_index[shingle]
        ).items():
            if 100 * overlap >= 75 * (
                len(doc_shingles) + len(shingle_sets[other_id]) - overlap
            ):
                min_root, max_root = sorted((find_root(doc_id), find_root(other_id)))
                parents[max_root] = min_root
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    return sorted(
        (doc_id, len(doc_shingles), find_root(doc_id), find_root(doc_id) == doc_id)
        for doc_id, doc_shingles in shingle_sets.items()
    )


def _extract_digits(match):
    return [int(char) for char in match[0] if char.isdigit()]


def _is_card_number(match):
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 32),
}
PERSONAL_DATA_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}


def spans(text, rules):
    """Return (kind, start, end) for every valid match, sorted by start and then by rule order."""
    matched_spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(matched_spans, key=lambda span: span[1])


def find_license_mentions(text):
    """Return the word count and the (start, label) of each short license mention."""
    words = re.findall(
        r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(_LOWER)
    )
    phrases = {
        "mit": ["under", "the", "mit", "license"],
        "apache-2": ["apache", "license", "version", "2"],
        "cc-by-nc": ["cc", "by", "nc"],
    }
    return len(words), [
        (start, label)
        for start in range(len(words))
        for label, phrase in phrases.items()
        if words[start : start + len(phrase)] == phrase
    ]


def best_path_score(scores, switch_penalty):
    """Return the score of the best label path (Viterbi) for one sequence."""
    path_scores = scores[0]
    for step_scores in scores[1:]:
        path_scores = (
            np.maximum(path_scores, path_scores.max() - switch_penalty) + step_scores
        )
    return path_scores.max()


def best_fit_loads(lengths, capacity):
    """Return the sorted bin loads from best-fit decreasing, packing one item at a time."""
    loads = []
    for length in sorted(lengths, reverse=True):
        if candidate_loads := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def min_bin_count(lengths, capacity):
    """Return the minimum number of bins, found by exhaustive search."""
    packings = {()}
    for length in lengths:
        packings = {
            tuple(sorted((*loads[:index], load + length, *loads[index + 1 :])))
            for loads in packings
            for index, load in enumerate((*loads, 0))
            if load + length <= capacity
        }
    return min(map(len, packings))


def nearest(vectors_by_id, query_ids, k):
    """Return (query, rank, id, cosine) for the exact k nearest neighbors of each query."""
    ids = np.array(list(vectors_by_id))
    matrix = np.array(list(vectors_by_id.values()), float)
    norms = np.sqrt((matrix * matrix).sum(axis=1))
    neighbors = []
    for query_id in sorted(query_ids):
        query_row = np.flatnonzero(ids == query_id)[0]
        similarities = (matrix * matrix[query_row]).sum(axis=1) / (
            norms * norms[query_row]
        )
        top_rows = [
            row for row in np.lexsort((ids, -similarities))[: k + 1] if row != query_row
        ][:k]
        neighbors += [
            (query_id, rank, ids[row], similarities[row])
            for rank, row in enumerate(top_rows, 1)
        ]
    return neighbors
