"""Document features for the quality classifier: text statistics and a hashed bag of words."""

import numpy as np

from playmart.llm import arrays
from playmart.llm.texts import Texts, Words

NUM_WORD_BUCKETS = 128

_PUNCTUATION = ".,;:?'\"()-"
_CHARACTER_PREDICATES = (
    str.isupper,
    str.islower,
    str.isdigit,
    str.isspace,
    "\n".__eq__,
    _PUNCTUATION.__contains__,
    lambda char: not (char.isalnum() or char.isspace() or char in _PUNCTUATION),
)
# Inclusive upper bounds of the word length buckets. Longer words go into one extra bucket.
_LENGTH_LIMITS = (1, 3, 6, 10, 20)
_REPEATED_NGRAM_SIZES = (1, 2, 4, 8)
NUM_MEASURES = (
    len(_CHARACTER_PREDICATES) + len(_LENGTH_LIMITS) + len(_REPEATED_NGRAM_SIZES) + 5
)


def extract_features(texts: Texts) -> np.ndarray:
    """Return one row per text: `NUM_MEASURES` statistics, then `NUM_WORD_BUCKETS` word features."""
    words = texts.words(lambda char: "" if char.isspace() else char.casefold())
    text_lengths = np.diff(texts.bounds)
    num_words = np.maximum(texts.totals(words.owners), 1)
    char_masks = [
        texts.table(predicate, bool).take(texts.codes)
        for predicate in _CHARACTER_PREDICATES
    ]
    char_masks.append(~arrays.mark_run_starts(texts.codes) & (texts.codes != ord("\n")))
    char_counts = [
        np.add.reduceat(mask, texts.bounds[:-1], dtype=np.int32) for mask in char_masks
    ]

    word_lengths = words.ends - words.starts
    word_counts = [
        *_count_words_by_class(
            texts,
            words,
            np.searchsorted(_LENGTH_LIMITS, word_lengths),
            len(_LENGTH_LIMITS) + 1,
        ),
        *(
            _count_repeated_ngrams(texts, words, ngram_size)
            for ngram_size in _REPEATED_NGRAM_SIZES
        ),
        texts.totals(
            words.owners, texts.table(str.isalnum, bool)[texts.codes[words.ends - 1]]
        ),
        *_count_words_by_class(
            texts,
            words,
            (words.hashes % NUM_WORD_BUCKETS).view(np.intp),
            NUM_WORD_BUCKETS,
        ),
    ]
    ratios = np.vstack([char_counts / text_lengths, word_counts / num_words])
    return np.vstack(
        [np.log(text_lengths), np.log(text_lengths / num_words), np.sqrt(ratios)]
    ).T


def _count_words_by_class(
    texts: Texts, words: Words, classes: np.ndarray, num_classes: int
) -> np.ndarray:
    """Count the words of each class in each text."""
    counts = np.bincount(
        words.owners * num_classes + classes, minlength=len(texts) * num_classes
    )
    return counts.reshape(-1, num_classes).T


def _count_repeated_ngrams(texts: Texts, words: Words, ngram_size: int) -> np.ndarray:
    """Count the word n-grams in each text that repeat an earlier n-gram of that text."""
    starts, hashes = arrays.window_hashes(words.hashes, words.owners, ngram_size)
    keys = np.sort(
        words.owners[starts] << 40 | (hashes >> np.uint64(24)).view(np.int64)
    )
    return texts.totals(keys[~arrays.mark_run_starts(keys)] >> 40)
