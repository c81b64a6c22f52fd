"""Encode texts as token IDs within Spark tasks, using a tokenizer definition from the `tokenizers` library."""

import os
import string
from collections.abc import Callable
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pricefeed.llm.arrays import to_contiguous, flatten_lists, list_array

TEXTS_PER_CALL = 1024
MOST_REMEMBERED_WORDS = 2_000_000

# A plain word is Latin letters plus optional trailing punctuation that cannot be part of a contraction or special token.
LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
LOWER_CASE = "".join(filter(str.islower, LATIN_LETTERS))
TRAILING_PUNCTUATION = '.,;:!?)"*#%&$'
PLAIN_WORD_PATTERN = f"^[{LATIN_LETTERS}]+[{TRAILING_PUNCTUATION}]*$"

# If this text gets the same IDs whether encoded whole or word by word, the tokenizer ignores case and whitespace.
PROBE_TEXT = " Two  WORDS,\tit's\n\n12 Été.\r\n" + " ".join(
    f"{LATIN_LETTERS}{mark} x{mark * 3}" for mark in TRAILING_PUNCTUATION
)


class Encoder:
    """A caching tokenizer wrapper that produces exactly the same IDs as the `tokenizers` library.

    If the tokenizer ignores case and whitespace, each distinct word is encoded once and then served from a cache.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = _build_char_mapping(self._tokenizer)
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))
        self.by_word = self._by_words(pa.array([PROBE_TEXT])).equals(
            self._by_library(pa.array([PROBE_TEXT]))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of `texts` and the token count of each text."""
        return flatten_lists(
            self._by_words(texts) if self.by_word else self._by_library(texts)
        )

    def _by_words(self, texts: pa.Array) -> pa.Array:
        return _concat_token_ids(
            pc.ascii_split_whitespace(texts.cast(pa.string())), self._of_words
        )

    def _of_words(self, words: pa.Array) -> pa.Array:
        """Encode `words`, lowercasing plain ones and splitting off their trailing punctuation to halve the cache keys."""
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary
        is_plain = pc.match_substring_regex(distinct_words, PLAIN_WORD_PATTERN)
        stems = pc.if_else(
            is_plain,
            pc.utf8_lower(pc.ascii_rtrim(distinct_words, TRAILING_PUNCTUATION)),
            distinct_words,
        )
        punctuation = pc.if_else(
            is_plain, pc.utf8_ltrim(distinct_words, LATIN_LETTERS), ""
        )
        interleaved = pa.concat_arrays([stems, punctuation]).take(
            np.arange(2 * len(distinct_words)).reshape(2, -1).T.ravel()
        )
        return _concat_token_ids(
            list_array(interleaved, np.full(len(distinct_words), 2)), self._remembered
        ).take(encoded.indices)

    def _remembered(self, words: pa.Array) -> pa.Array:
        if len(self._words) > MOST_REMEMBERED_WORDS:
            # Evict the newest cache entries, because frequent words tend to be seen first.
            oldest = slice(MOST_REMEMBERED_WORDS // 2)
            self._words, self._word_ids = self._words[oldest], self._word_ids[oldest]
        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._of_new_words(encoded.dictionary[n_cached:])]
        )
        self._words = encoded.dictionary
        return self._word_ids.take(encoded.indices[n_cached:])

    def _of_new_words(self, words: pa.Array) -> pa.Array:
        """Encode uncached words, skipping normalization and pre-tokenization for those with only lowercase letters."""
        model = self._tokenizer.model

        def encode_word(word: str) -> list[int]:
            if word.strip(LOWER_CASE):
                return self._tokenizer.encode(word, add_special_tokens=False).ids
            return [
                token.id for token in model.tokenize(word.translate(self._spelling))
            ]

        return _encode_in_batches(words, lambda batch: list(map(encode_word, batch)))

    def _by_library(self, texts: pa.Array) -> pa.Array:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return _encode_in_batches(
            texts, lambda batch: [encoding.ids for encoding in encode(batch)]
        )


def _build_char_mapping(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each lowercase letter to its pre-tokenized form, since the subword model may be byte-level."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        {
            ord(letter): pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in LOWER_CASE
        }
        if pre_tokenizer
        else {}
    )


def _encode_in_batches(
    texts: pa.Array, encode: Callable[[list[str]], list[list[int]]]
) -> pa.Array:
    encoded_batches = []
    for start in range(0, len(texts), TEXTS_PER_CALL):
        ids = encode(texts[start : start + TEXTS_PER_CALL].to_pylist())
        encoded_batches.append(
            list_array(
                np.fromiter(chain.from_iterable(ids), np.uint32),
                np.fromiter(map(len, ids), int),
            )
        )
    return to_contiguous(pa.chunked_array(encoded_batches, pa.list_(pa.uint32())))


def _concat_token_ids(
    string_lists: pa.ListArray, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.Array:
    """Encode the strings in each list and concatenate their token IDs."""
    ids = encode(string_lists.values)
    return pa.ListArray.from_arrays(ids.offsets.take(string_lists.offsets), ids.values)
