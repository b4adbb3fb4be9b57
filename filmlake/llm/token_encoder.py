"""Batch text encoding with the ``tokenizers`` library."""

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from filmlake.llm.arrays import sizes_to_offsets
from filmlake.llm.features import (
    flatten_bytes,
    list_array,
    split_on_whitespace,
    decode_strings,
)

_REMEMBERED_WORDS = 700_000
_WORDS_PER_LINE = 32
_TEXTS_PER_CALL = 16
_PROBE_TEXT = " One  TWO,\nthree's\t4 five. six.., \r\n\x0b\x0c"


class TokenEncoder:
    """Batch encoder that produces exactly the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    If a tokenizer uses an end-of-word suffix, ignores case, splits off punctuation and drops whitespace, encoding a
    text is equivalent to encoding its words individually. In that case, token ids are stored per word in a bounded
    cache, and only cache misses are passed to the tokenizer.
    """

    def __init__(self, path: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._special_tokens = [
            token.content.encode().lower() for token in added_tokens
        ]
        probe = pa.array([_PROBE_TEXT])
        full_text_ids, per_word_ids = (
            self._encode_each(texts).flatten()
            for texts in (probe, self._words_of(probe)[0])
        )
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._goes_by_word = bool(suffix) and full_text_ids == per_word_ids
        self._ends_word = np.zeros(self._tokenizer.get_vocab_size(), bool)
        if suffix:
            self._ends_word[
                [
                    i
                    for token, i in self._tokenizer.get_vocab().items()
                    if token.endswith(suffix)
                ]
            ] = True
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. Null text is treated as empty."""
        if not self._goes_by_word:
            ids = self._encode_each(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words, offsets = self._words_of(texts)
        # Evict the newest entries when the cache is full, since the words seen first tend to be the most frequent.
        n_cached = (
            len(self._words)
            if len(self._words) <= _REMEMBERED_WORDS
            else _REMEMBERED_WORDS * 7 // 8
        )
        dict_array = pa.concat_arrays(
            [self._words[:n_cached], words]
        ).dictionary_encode()
        self._word_ids = pa.concat_arrays(
            [
                self._word_ids[:n_cached],
                self._encode_words(dict_array.dictionary[n_cached:]),
            ]
        )
        self._words = dict_array.dictionary
        ids = self._word_ids.take(dict_array.indices[n_cached:])
        return ids.values.to_numpy(), ids.offsets.to_numpy()[offsets]

    def _words_of(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words, normalised so that ``Word``, ``word`` and ``word.`` share one cache entry.

        Normalisation is skipped where it could change the ids: in a batch with a special token, and before an accent.
        """
        data, offsets = flatten_bytes(texts.fill_null(""))
        lowercase_bytes = data.tobytes().lower()
        if any(token in lowercase_bytes for token in self._special_tokens):
            return split_on_whitespace(texts)
        lowercased = np.frombuffer(lowercase_bytes, np.uint8)
        next_byte = np.roll(data, -1)
        precedes_punctuation = (next_byte == ord(".")) | (next_byte == ord(","))
        split_points = 1 + np.flatnonzero(
            precedes_punctuation & (lowercased >= ord("a")) & (lowercased <= ord("z"))
        )
        normalised = np.insert(
            np.where(next_byte < 0x80, lowercased, data), split_points, ord(" ")
        )
        buffers = [
            None,
            pa.py_buffer(offsets + np.searchsorted(split_points, offsets)),
            pa.py_buffer(normalised),
        ]
        return split_on_whitespace(
            pa.Array.from_buffers(pa.large_string(), len(texts), buffers)
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word.

        For speed, alphabetic words are joined into lines, encoded, and split at end-of-word tokens. Every word has at
        least one such token. If there are more of them than words, fall back to encoding each word individually.
        """
        is_alpha = np.asarray(pc.utf8_is_alpha(words))
        alpha_words = words.filter(is_alpha)
        lines = pc.binary_join(
            list_array(
                alpha_words,
                np.append(
                    np.arange(0, len(alpha_words), _WORDS_PER_LINE), len(alpha_words)
                ),
            ),
            " ",
        )
        ids = self._encode_each(lines).values.to_numpy()
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(word_ends) != len(alpha_words):
            return self._encode_each(words)
        encoded = pa.concat_arrays(
            [
                list_array(ids, np.append(0, word_ends)),
                self._encode_each(words.filter(~is_alpha)),
            ]
        )
        return encoded.take(
            np.where(
                is_alpha, np.cumsum(is_alpha), len(alpha_words) + np.cumsum(~is_alpha)
            )
            - 1
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        ids, sizes = [np.zeros(0, np.uint32)], []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = decode_strings(texts[start : start + _TEXTS_PER_CALL])
            encoded = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
            sizes += map(len, encoded)
        return list_array(
            np.concatenate(ids), sizes_to_offsets(np.array(sizes, np.int64))
        )


@lru_cache(maxsize=1)
def load_encoder(path: str) -> TokenEncoder:
    return TokenEncoder(path)
