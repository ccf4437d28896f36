"""Batch-encode text to token ids using a ``tokenizers`` file."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from blotter.llm.arrays import split_words

MAX_CACHED_WORDS = 1 << 21
_TEXTS_PER_BATCH = 256
_IDS_TYPE = pa.list_(pa.uint32())
_SPACING_SAMPLE = " It's a\ttest,  of 12\r\n\nkinds of\x0bwhite\x0cspace . "


class TextEncoder:
    """Encodes texts without adding special tokens.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. In that case each
    word is encoded once and cached, which is several times faster. Words are first seen roughly in order of
    frequency, so the newer half of the cache is evicted when it fills up.
    """

    def __init__(self, definition: bytes, remembered_words: int = MAX_CACHED_WORDS):
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Spark already runs one task per core.
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._limit = remembered_words
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _IDS_TYPE)
        by_text, by_word = (
            self._encode_each(pa.array(texts))
            for texts in ([_SPACING_SAMPLE], _SPACING_SAMPLE.split())
        )
        self._drops_white_space = by_text.values == by_word.values

    def encode(self, texts: pa.StringArray) -> list[np.ndarray]:
        if self._drops_white_space:
            words, offsets = split_words(texts.cast(pa.string()))
            encoded = self._encode_words(words)
        else:
            encoded = self._encode_each(texts)
            offsets = np.arange(len(texts) + 1)
        return np.split(
            encoded.values.to_numpy(), encoded.offsets.to_numpy()[offsets[1:]]
        )[:-1]

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        if len(self._words) > self._limit:
            self._words, self._word_ids = (
                self._words[: self._limit // 2],
                self._word_ids[: self._limit // 2],
            )
        dict_encoded = words.dictionary_encode()
        # Looking up cached words in the batch's dictionary needs a much smaller hash table than the reverse.
        dict_indices = pc.index_in(self._words, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices.drop_null().to_numpy()] = np.flatnonzero(
            dict_indices.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = dict_encoded.dictionary.take(cache_misses)
        self._words, self._word_ids = (
            pa.concat_arrays([self._words, new_words]),
            pa.concat_arrays([self._word_ids, self._encode_each(new_words)]),
        )
        return self._word_ids.take(cache_indices).take(dict_encoded.indices)

    def _encode_each(self, texts: pa.StringArray) -> pa.ListArray:
        chunks = [pa.array([], _IDS_TYPE)]
        for start in range(0, len(texts), _TEXTS_PER_BATCH):
            batch = (
                texts.slice(start, _TEXTS_PER_BATCH)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(pa.array([encoding.ids for encoding in encodings], _IDS_TYPE))
        return pa.concat_arrays(chunks)


@lru_cache(maxsize=1)
def load_encoder(definition: bytes) -> TextEncoder:
    """Return an encoder for the tokenizer file contents, cached across tasks in each Python worker."""
    return TextEncoder(definition)
