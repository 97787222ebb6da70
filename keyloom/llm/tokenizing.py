"""Batch encoding of texts to token IDs, using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from keyloom.llm.batches import chunk_slices
from keyloom.llm.ragged import Ragged, utf8_bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
REMEMBERED_WORDS = 1_000_000
_WORDS_PER_RUN, _RUNS_PER_CALL = 64, 16


def read_vocabulary(path: str | None = None) -> str:
    """Read a vocabulary file, defaulting to the byte-level vocabulary in the ``TOKENIZER_DIR`` directory."""
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text(encoding="utf-8")


class Encoder:
    """Encodes texts to token IDs without adding special tokens. Special tokens in the input are treated as text.

    A plain byte-level vocabulary never merges across word boundaries. In that case, the IDs of up to
    ``REMEMBERED_WORDS`` words are cached and only cache misses are encoded, which is several times faster.
    """

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(vocabulary)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._by_word = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and all(token["special"] for token in config["added_tokens"])
        )
        if self._by_word:
            token_to_id = config["model"]["vocab"]
            self._token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int64)
            self._token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))
            self._forget()

    def encode(self, texts: pa.Array) -> Iterator[Ragged]:
        """Yield the token IDs of the texts in chunks of consecutive rows."""
        chunks = [texts[row_slice] for row_slice in chunk_slices(texts)]
        if not self._by_word:
            for chunk in chunks:
                encodings = self._tokenizer.encode_batch_fast(
                    chunk.to_pylist(), add_special_tokens=False
                )
                yield Ragged.of_rows(
                    [np.array(encoding.ids, np.int32) for encoding in encodings]
                )
            return
        words, bounds = zip(*map(_pre_tokenize, chunks))
        dict_encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
        cache_indices = self._learn(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        indices_by_chunk = Ragged.of_lengths(
            cache_indices, [len(chunk_words) for chunk_words in words]
        )
        cached_ids, lengths = self._ids, self._ids.lengths
        for chunk, word_offsets in enumerate(bounds):
            token_counts = lengths[indices_by_chunk[chunk]]
            cache_offsets = Ragged.of_lengths(
                np.repeat(cached_ids.bounds[indices_by_chunk[chunk]], token_counts),
                token_counts,
            )
            yield Ragged(
                cached_ids.values[cache_offsets.values + cache_offsets.places],
                cache_offsets.bounds[word_offsets],
            )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), Ragged.of_lengths(
            np.zeros(0, np.int32), []
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, and return each word's cache index. ``words`` must be distinct."""
        if len(self._words) > REMEMBERED_WORDS:
            self._forget()
        # Look up cached words in the batch so the hash table is built on one batch rather than the whole cache.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1, np.int32)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        cached_ids = self._ids
        new_ids = self._encode_words(new_words)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = Ragged.of_lengths(
            np.append(cached_ids.values, new_ids.values),
            np.append(cached_ids.lengths, new_ids.lengths),
        )
        return cache_indices

    def _encode_words(self, words: pa.Array) -> Ragged:
        word_bytes = utf8_bytes(words)
        first_byte, second_byte = (
            word_bytes.values.take(word_bytes.bounds[:-1] + offset, mode="clip")
            for offset in (0, 1)
        )
        # The regex already splits before a space followed by a visible character, so such words can stay concatenated.
        joins_previous = (
            (word_bytes.lengths > 1)
            & (first_byte == 0x20)
            & _is_visible_ascii(second_byte)
        )
        joins_previous[::_WORDS_PER_RUN] = False
        runs = _split_at_offsets(
            word_bytes.values, word_bytes.bounds[np.append(~joins_previous, True)]
        )
        id_chunks = [np.zeros(0, np.int32)]
        for batch in batched(runs.to_pylist(), _RUNS_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                [list(batch)], is_pretokenized=True, add_special_tokens=False
            )
            id_chunks.append(np.array(encodings[0].ids, np.int32))
        ids = np.concatenate(id_chunks)
        return Ragged(
            ids,
            np.searchsorted(
                np.cumsum(self._token_bytes[ids]), word_bytes.bounds, "right"
            ),
        )


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the words in all texts, and the offset of each text's first word.

    Splits only where the byte-level regex is guaranteed to split: after an ASCII letter followed by an ASCII
    non-letter, and before a space with a visible ASCII character on at least one side.
    """
    text_bytes = utf8_bytes(texts)
    data = text_bytes.values
    is_letter = (data | 0x20) - ord("a") < 26
    is_visible = _is_visible_ascii(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[1:-2] |= (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    is_boundary[text_bytes.bounds] = True
    offsets = np.flatnonzero(is_boundary)
    return _split_at_offsets(data, offsets), np.searchsorted(offsets, text_bytes.bounds)


def _is_visible_ascii(data: np.ndarray) -> np.ndarray:
    return (data > 0x20) & (data < 0x7F)


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )
