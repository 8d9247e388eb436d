"""Licence notice detection using a positional inverted index of rare words.

One pass over the corpus computes the inverse document frequency (IDF) of each template word. The
rarest words of each key phrase are its anchors, which the index maps to (phrase, position) postings.
Only anchors are looked up in a document. When all anchors of a phrase agree on a start position, the
phrase is verified word for word, and a template matches if all its key phrases align.
Every occurrence of a phrase contains its anchors, so the index introduces no false negatives.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playmart.llm import arrays
from playmart.llm.license_templates import TEMPLATES, LicenseTemplate
from playmart.llm.sums import sum_over_rows
from playmart.llm.texts import (
    Texts,
    Words,
    ascii_lower,
    iter_chunk_slices,
    apply_text_udf,
    prepare_text_for_udf,
)

ANCHORS_PER_PHRASE = 2

_MATCH_FIELDS = (
    "template: bigint, label: string, start: bigint, end: bigint, score: double"
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES, slack: int = 6
) -> DataFrame:
    """Return `doc_id`, `n_words` and `matches` (sorted by start, then template) for each row.

    Words are runs of ASCII alphanumerics and non-ASCII characters, with A-Z lowercased. Each match
    has a `template` index, a `label`, the `start` and `end` word offsets of its key phrases, and a
    `score`: the IDF-weighted fraction of template words found at their expected positions. A key
    phrase may be up to `slack` words from its expected position relative to the previous phrase.
    Null and empty texts have no words. Rows are scanned independently, regardless of id.
    """
    parsed_templates = [_Wording.of(template) for template in templates]
    vocabulary = np.unique(
        np.concatenate([parsed.hashes for parsed in parsed_templates])
    )
    index = LicenseIndex(
        parsed_templates, dict(zip(vocabulary, _compute_idf(docs, vocabulary))), slack
    )
    scanned = apply_text_udf(
        index.scan, f"n_words bigint, matches array<struct<{_MATCH_FIELDS}>>"
    )
    return docs.select("doc_id", scanned.alias("scanned")).select("doc_id", "scanned.*")


def _extract_words(texts: Texts) -> Words:
    return texts.words(
        lambda char: ascii_lower(char) if char.isalnum() or char > "\x7f" else ""
    )


def _compute_idf(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Return the inverse document frequency of each vocabulary word across `docs`."""

    def accumulate_counts(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        for chunk in iter_chunk_slices(batch["text"]):
            words = _extract_words(Texts(batch["text"][chunk].to_pylist()))
            term_ids = arrays.lookup_indices(words.hashes, vocabulary)
            doc_term_keys = np.unique(
                (words.owners * len(vocabulary) + term_ids)[term_ids >= 0]
            )
            np.add.at(counts, doc_term_keys % len(vocabulary), 1)
        counts[-1] += len(batch)

    counts = sum_over_rows(
        docs.select(prepare_text_for_udf()), accumulate_counts, (len(vocabulary) + 1,)
    )
    return np.log((counts[-1] + 2) / (counts[:-1] + 1))


@dataclass(frozen=True)
class _Wording:
    """A parsed template: its label, word hashes and the word range of each key phrase."""

    label: str
    hashes: np.ndarray
    phrases: list[range]

    @classmethod
    def of(cls, template: LicenseTemplate) -> "_Wording":
        parts = Texts(re.split(r"\{\{|\}\}", template.text))
        words = _extract_words(parts)
        offsets = arrays.sizes_to_offsets(parts.totals(words.owners))
        phrases = [range(*offsets[i : i + 2]) for i in range(1, len(parts), 2)]
        if not phrases or not all(phrases):
            raise ValueError(
                f"A template for {template.label} needs key phrases with words"
            )
        return cls(template.label, words.hashes, phrases)


class LicenseIndex:
    """Inverted index from anchor word to (phrase, position). Size depends only on the templates."""

    def __init__(self, templates: list[_Wording], idf: dict[int, float], slack: int):
        self._wordings, self._slack = templates, slack
        self._weights = [
            np.array([idf[word] for word in template.hashes]) for template in templates
        ]
        self._phrases = [
            (i, phrase)
            for i, template in enumerate(templates)
            for phrase in template.phrases
        ]
        self._postings: dict[int, list[tuple[int, int]]] = {}
        for phrase_id, (template_id, phrase) in enumerate(self._phrases):
            rarest_first = np.argsort(
                -self._weights[template_id][phrase], kind="stable"
            )
            for position in rarest_first[:ANCHORS_PER_PHRASE]:
                anchor = templates[template_id].hashes[phrase[position]]
                self._postings.setdefault(anchor, []).append((phrase_id, position))
        self._anchors = np.array(list(self._postings), np.uint64)

    def scan(self, texts: Texts) -> pa.Array:
        """Return the word count and licence matches for each text."""
        words = _extract_words(texts)
        phrase_starts = self._verified_phrases(words)
        results = [np.zeros((4, 0))]
        for template_id in {template_id for template_id, _ in phrase_starts}:
            starts, ends, scores = self._align(template_id, phrase_starts, words)
            results.append(
                np.stack([np.full(len(starts), template_id), starts, ends, scores])
            )
        results = np.concatenate(results, axis=1)
        results = results[:, np.lexsort(results[:2])]
        template_ids, starts, ends = results[:3].astype(np.int64)

        word_counts = texts.totals(words.owners)
        text_indices = words.owners[starts]
        text_offsets = arrays.sizes_to_offsets(word_counts)[text_indices]
        matches = arrays.to_struct_array(
            template=template_ids,
            label=pa.array([template.label for template in self._wordings]).take(
                template_ids
            ),
            start=starts - text_offsets,
            end=ends - text_offsets,
            score=results[3],
        )
        return arrays.to_struct_array(
            n_words=word_counts,
            matches=arrays.to_list_array(matches, texts.totals(text_indices)),
        )

    def _verified_phrases(self, words: Words) -> dict[tuple[int, range], np.ndarray]:
        """Return sorted start positions of matched key phrases, keyed by (template id, phrase)."""
        anchor_ids = arrays.lookup_indices(words.hashes, self._anchors)
        hits = np.flatnonzero(anchor_ids >= 0)
        candidates: dict[int, list[np.ndarray]] = {}
        for anchor_id in np.unique(anchor_ids[hits]):
            for phrase_id, position in self._postings[self._anchors[anchor_id]]:
                candidates.setdefault(phrase_id, []).append(
                    hits[anchor_ids[hits] == anchor_id] - position
                )

        verified = {}
        for phrase_id, candidate_starts in candidates.items():
            template_id, phrase = self._phrases[phrase_id]
            starts, anchor_counts = np.unique(
                np.concatenate(candidate_starts), return_counts=True
            )
            starts = starts[
                (anchor_counts == min(len(phrase), ANCHORS_PER_PHRASE)) & (starts >= 0)
            ]
            expected = self._wordings[template_id].hashes[phrase]
            is_match = _match_words_at_positions(
                words, starts, starts[:, None] + np.arange(len(phrase)), expected
            )
            if is_match.all(axis=1).any():
                verified[template_id, phrase] = starts[is_match.all(axis=1)]
        return verified

    def _align(
        self,
        template_id: int,
        phrase_starts: dict[tuple[int, range], np.ndarray],
        words: Words,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Align a template's key phrases in order; return each full match's start, end and score."""
        template = self._wordings[template_id]
        if any(
            (template_id, phrase) not in phrase_starts for phrase in template.phrases
        ):
            return np.zeros((3, 0))
        previous, *remaining = template.phrases
        starts = phrase_starts[template_id, previous]
        positions = starts[:, None] + np.arange(len(template.hashes)) - previous.start
        for phrase in remaining:
            candidates = phrase_starts[template_id, phrase]
            expected = positions[:, phrase.start]
            earliest = np.maximum(
                expected - self._slack, positions[:, previous[-1]] + 1
            )
            actual = candidates.take(np.searchsorted(candidates, earliest), mode="clip")
            is_aligned = (actual >= earliest) & (actual <= expected + self._slack)
            is_aligned &= words.owners[actual] == words.owners[starts]
            positions[:, phrase.start :] += (actual - expected)[:, None]
            starts = starts[is_aligned]
            positions = positions[is_aligned]
            previous = phrase
        weights = self._weights[template_id]
        missing_weight = (
            ~_match_words_at_positions(words, starts, positions, template.hashes)
            @ weights
        )
        return (
            starts,
            positions[:, previous[-1]] + 1,
            1 - missing_weight / weights.sum(),
        )


def _match_words_at_positions(
    words: Words, starts: np.ndarray, positions: np.ndarray, expected: np.ndarray
):
    """Return a mask of expected words found at `positions` in the same text as each row's start."""
    clipped = positions.clip(0, len(words) - 1)
    same_text = words.owners[clipped] == words.owners[starts][:, None]
    return (positions == clipped) & same_text & (words.hashes[clipped] == expected)
