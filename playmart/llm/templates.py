"""Convert texts to templates by replacing numbers, units and names with typed placeholders."""

import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from playmart.llm.arrays import splitmix64, lookup_indices, mark_run_starts
from playmart.llm.bloom import BloomFilter
from playmart.llm.scripts import is_unspaced
from playmart.llm.texts import Texts, Words, casefold_char

LITERAL, NUMBER, UNIT, NAME = range(4)

# English numerals, and words treated as units when they follow a number.
NUMERALS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
"""
UNITS = """
    mm cm m km meter meters metre metres centimeters centimetres kilometer kilometers kilometre
    kilometres inch inches ft foot feet yard yards mile miles mph
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons tonnes
    ml l liter liters litre litres cup cups gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen rupees percent degree degrees
"""
# Common sentence-initial words that are not names, even if a benchmark never uses them elsewhere.
SENTENCE_STARTERS = """
    a an the this that these those there it he she they we you if when then after before each every
    how what which who why where in on at for find calculate question answer
"""


@dataclass(frozen=True)
class Tokens:
    """Tokens in reading order.

    Attributes:
        owners: Index of the text that each token belongs to.
        symbols: Hash of the word, or of the placeholder type for placeholders.
        slots: Hash of the value that a placeholder replaces; 0 for other tokens.
    """

    owners: np.ndarray
    symbols: np.ndarray
    slots: np.ndarray


class Canonicaliser:
    """Splits a batch of texts into case-folded, NFKC-normalised words, ignoring punctuation.

    In scripts written without spaces, each character counts as a word.
    """

    def __init__(self, texts: Iterable[str | None]):
        normalised = (unicodedata.normalize("NFKC", text or "") for text in texts)
        self._texts = Texts(text.replace("ß", "ss") for text in normalised)
        self.words = self._texts.words(
            lambda char: casefold_char(char, "LMN"), is_unspaced
        )

    def lower_case_words(self) -> np.ndarray:
        """Return the hashes of words that start with a lowercase letter and so are not names."""
        return self.words.hashes[self._test(str.islower, self.words.starts)]

    def verbatim(self) -> Tokens:
        """Return the words as literal tokens, without placeholders."""
        return Tokens(
            self.words.owners, self.words.hashes, np.zeros_like(self.words.hashes)
        )

    def template(self, common_words: BloomFilter) -> Tokens:
        """Return tokens with numbers, units and names replaced by placeholders.

        Adjacent placeholders of the same type are merged, as in "1,250.5" or "Ada Byron".
        A capitalised word is a name unless it starts a sentence and is in `common_words`.
        """
        words = self.words
        types = self._types(self.words, common_words)
        has_gap = words.starts - np.roll(words.ends, 1) > 1
        run_starts = np.flatnonzero(
            (types == LITERAL) | has_gap | mark_run_starts(types, words.owners)
        )
        tokens = words.joined(run_starts)
        types = types[run_starts]
        is_slot = types != LITERAL
        symbols = np.where(
            is_slot, splitmix64(np.arange(NAME + 1)).take(types), tokens.hashes
        )
        return Tokens(tokens.owners, symbols, tokens.hashes * is_slot)

    def _types(self, words: Words, common_words: BloomFilter) -> np.ndarray:
        types = np.full(len(words), LITERAL, np.int8)
        is_title_case = self._test(str.isupper, words.starts) & self._test(
            str.islower, words.starts + 1
        )
        types[is_title_case] = NAME
        after_terminator = self._test(".!?:".__contains__, np.roll(words.ends, 1))
        after_newline_or_quote = self._test('\n"“'.__contains__, words.starts - 1)
        sentence_starts = np.flatnonzero(
            is_title_case & (after_terminator | after_newline_or_quote)
        )
        types[sentence_starts[common_words.admitted(words.hashes[sentence_starts])]] = (
            LITERAL
        )

        is_number = self._test(str.isdigit, words.starts) | _is_in_lexicon(
            words.hashes, NUMERALS
        )
        types[is_number] = NUMBER
        unit_candidates = np.flatnonzero(
            np.roll(is_number, 1) & ~mark_run_starts(words.owners)
        )
        types[unit_candidates[_is_in_lexicon(words.hashes[unit_candidates], UNITS)]] = (
            UNIT
        )
        return types

    def _test(self, predicate, positions: np.ndarray) -> np.ndarray:
        return self._texts.table(predicate, bool).take(
            self._texts.codes.take(positions)
        )


def _is_in_lexicon(hashes: np.ndarray, lexicon: str) -> np.ndarray:
    return lookup_indices(hashes, Canonicaliser([lexicon]).words.hashes) >= 0
