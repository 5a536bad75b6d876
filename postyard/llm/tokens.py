"""Batch tokenization of texts with a ``tokenizers`` vocabulary."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Size limit for each worker's cache of words and their token ids.
_MAX_CACHE_BYTES = 16 << 20
_WORDS_PER_CALL = 256
_SEPARATOR = "^"
_PROBE_TEXT = " It's  two\twords,\n\n3.14 déjà\r\nvu\x0b-\x0c中文 ^ "


class Encoder:
    """Caching encoder that produces the same ids as the tokenizer, without adding special tokens.

    If the tokenizer discards whitespace, no token spans two words. Each distinct word is then
    encoded once and cached, which is several times faster than encoding the full text.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1
        self._separator = self._encode(_SEPARATOR)
        per_word_ids = [
            token for word in _PROBE_TEXT.split() for token in self._encode(word)
        ]
        self._splits_at_spaces = (
            per_word_ids == self._encode(_PROBE_TEXT) and len(self._separator) == 1
        )
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.StringArray) -> list[np.ndarray]:
        """Return the token ids for each text."""
        if not self._splits_at_spaces:
            return [np.array(self._encode(text.as_py()), np.int32) for text in texts]
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        end_offsets = ids.offsets.to_numpy()[words.offsets.to_numpy()[1:-1]]
        return np.split(ids.flatten().to_numpy(), end_offsets)

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _look_up(self, words: pa.StringArray) -> pa.ListArray:
        # Build the hash table from the batch and probe it with the cached words to keep it small.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        uncached = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(uncached))

        offsets = range(0, len(uncached), _WORDS_PER_CALL)
        new_ids = [
            self._encode_words(uncached.slice(i, _WORDS_PER_CALL).to_pylist())
            for i in offsets
        ]
        word_ids = pa.concat_arrays([self._word_ids, *new_ids])
        if self._words.nbytes + uncached.nbytes + word_ids.nbytes <= _MAX_CACHE_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, uncached]),
                word_ids,
            )
        return word_ids.take(cache_indices)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode multiple words in one tokenizer call, terminating each with a separator."""
        ids = np.array(self._encode(f" {_SEPARATOR} ".join([*words, ""])), np.int32)
        is_separator = ids == self._separator[0]
        if is_separator.sum() != len(words):
            return pa.array([self._encode(word) for word in words], self._word_ids.type)
        end_offsets = np.flatnonzero(is_separator) - np.arange(len(words))
        return pa.ListArray.from_arrays(
            np.append(0, end_offsets).astype(np.int32), ids[~is_separator]
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a tokenizer file's contents, cached per process."""
    return Encoder(definition)
