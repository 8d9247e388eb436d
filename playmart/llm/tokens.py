"""Batch tokenization using a byte-level BPE definition from the `tokenizers` library."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from playmart.llm.arrays import sizes_to_offsets, concat_ranges

# The split pattern used by the ByteLevel pre-tokenizer.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A short Latin, Greek or Cyrillic word with its leading space or newline.
_PLAIN_WORD_PATTERN = r"^[ \n][\x{21}-\x{7e}\x{a1}-\x{52f}]{1,64}$"


class Encoder:
    """Produces the ids of `Tokenizer.encode(text, add_special_tokens=False)` at a tenth of the cost.

    No token spans a word and the whitespace after it, so texts are split there and each distinct
    word is encoded once. Plain words are encoded in one `tiktoken` call, using the vocabulary as
    merge ranks; all others fall back to `tokenizers`. The definition must pass
    `validate_tokenizer_definition`.
    """

    def __init__(self, definition: str, match_special_tokens: bool = True):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = not match_special_tokens
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

        byte_decoder = _build_byte_decoder()
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in self._tokenizer.get_vocab().items()
            if token not in self._added
        }
        self._bulk = tiktoken.Encoding(
            "", pat_str=_PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the token count per text. Nulls have no tokens."""
        words, word_offsets = _split_before_whitespace(texts)
        dictionary_array = pc.dictionary_encode(words)
        ids, starts, sizes = self._encode_words(dictionary_array.dictionary)
        word_indices = dictionary_array.indices.to_numpy()
        sizes = sizes[word_indices]
        return ids[concat_ranges(starts[word_indices], sizes)], np.diff(
            sizes_to_offsets(sizes)[word_offsets]
        )

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, plus each word's start offset and token count."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        for token in self._added:
            is_plain = pc.and_not(is_plain, pc.match_substring(words, token))
        is_plain = is_plain.to_numpy(zero_copy_only=False)

        bulk_words = words.filter(is_plain)
        bulk_text = pc.binary_join(
            pa.ListArray.from_arrays([0, len(bulk_words)], bulk_words), ""
        )[0].as_py()
        bulk_ids = self._bulk.encode_to_numpy(bulk_text, disallowed_special=())
        byte_offsets = sizes_to_offsets(pc.binary_length(bulk_words).to_numpy())
        bulk_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[bulk_ids]), byte_offsets
        )
        fallback_ids = [
            np.array(
                self._tokenizer.encode(word, add_special_tokens=False).ids, np.uint32
            )
            for word in words.filter(~is_plain).to_pylist()
        ]
        fallback_offsets = len(bulk_ids) + sizes_to_offsets(
            [len(ids) for ids in fallback_ids]
        )

        starts, sizes = np.zeros((2, len(words)), np.int64)
        for mask, offsets in ((is_plain, bulk_offsets), (~is_plain, fallback_offsets)):
            starts[mask], sizes[mask] = offsets[:-1], np.diff(offsets)
        return np.concatenate([bulk_ids, *fallback_ids]), starts, sizes


def validate_tokenizer_definition(definition: str) -> None:
    """Raise `ValueError` if the JSON defines a tokenizer whose ids `Encoder` cannot reproduce."""
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    required = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if (
        model["type"] != "BPE"
        or config["normalizer"]
        or not required.items() <= pre_tokenizer.items()
    ):
        raise ValueError("The tokenizer must be a byte-level BPE without a normalizer")
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merge_ids != sorted(merge_ids):
        raise ValueError("The tokenizer's ids must follow the order of its merges")
    for token in config["added_tokens"]:
        if token["rstrip"] or len(token["content"].split()) > 1:
            raise ValueError(
                f"The added token {token['content']!r} reaches beyond its word"
            )


def _build_byte_decoder() -> dict[int, int]:
    """Map the vocabulary characters that represent unprintable bytes back to those bytes."""
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return dict(enumerate(unprintable, 256))


def _split_before_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words with leading whitespace; return the words and per-text word offsets.

    Splits occur only after a character known not to be whitespace: printable ASCII, or a two-byte
    character at or above U+00C0.
    """
    texts = pa.concat_arrays([texts.fill_null("").cast(pa.string())])
    text_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    data = np.frombuffer(texts.buffers()[2], np.uint8, text_offsets[-1])
    is_non_whitespace = (data > 0x20) & (data < 0x7F)
    is_non_whitespace[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_non_whitespace[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), texts.buffers()[2]
    )
    return words, np.searchsorted(offsets, text_offsets)
