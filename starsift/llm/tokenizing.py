"""Batch encoding of texts to token IDs, using a ``tokenizers`` file."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starsift.functions.text import WHITESPACE
from starsift.llm.texts import (
    Units,
    to_binary_array,
    bounded_slices,
    gather_ranges,
    sizes_to_offsets,
)

# Limit the text passed per tokenizer call, since the output is about 40 times larger.
_MAX_BYTES_PER_CALL = 1 << 14


class BatchTokenizer:
    """Produces the same token IDs as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level BPE never merges across the start of a word, so each distinct word is encoded
    once and cached, which is several times faster. Other tokenizers fall back to whole texts.
    """

    def __init__(self, tokenizer_json: str, remembered_words: int = 1_000_000):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered_words = remembered_words
        config = json.loads(tokenizer_json)
        self._by_word = _preserves_word_boundaries(config)

        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._opens_word = np.ones(256, bool)
        self._opens_word[
            [text[0] for text in (*map(str.encode, WHITESPACE), *added_tokens.values())]
        ] = 0
        vocabulary = {
            id_: token for token, id_ in self._tokenizer.get_vocab().items()
        } | added_tokens
        self._token_bytes = np.zeros(max(vocabulary) + 1, np.int64)
        self._token_bytes[list(vocabulary)] = list(map(len, vocabulary.values()))
        self._forget()

    @classmethod
    def sharing(cls, state: dict) -> "BatchTokenizer":
        """Create a tokenizer that shares another instance's ``vars``.

        The state dict can be unpickled even where this class is not importable.
        """
        tokenizer = cls.__new__(cls)
        tokenizer.__dict__ = state
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and per-text offsets. Nulls are treated as empty."""
        if not self._by_word:
            encoded = [self._ids(text.as_py() or "") for text in texts]
            return np.concatenate(encoded), sizes_to_offsets(list(map(len, encoded)))
        units = Units.of_bytes(texts)
        boundaries = self._word_borders(units)
        cache_indices = self._look_up(to_binary_array(units.data, boundaries))
        starts = self._offsets[cache_indices]
        sizes = self._offsets[cache_indices + 1] - starts
        offsets = sizes_to_offsets(sizes)[np.searchsorted(boundaries, units.firsts)]
        return gather_ranges(self._word_ids, starts, sizes), offsets

    def _word_borders(self, units: Units) -> np.ndarray:
        """Return split offsets: text boundaries, and separators that precede a word in their text."""
        separators = np.flatnonzero(
            (units.data[:-1] == ord(" ")) | (units.data[:-1] == ord("\n"))
        )
        is_boundary = np.zeros(len(units) + 1, bool)
        is_boundary[separators[self._opens_word[units.data[separators + 1]]]] = True
        is_boundary[units.firsts - 1] = False
        is_boundary[units.firsts] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any misses first."""
        if len(self._words) > self._remembered_words:
            self._forget()
        dict_encoded = words.dictionary_encode()
        # Probe the batch with the cached words, since a hash table of the cache would be much larger.
        batch_indices = pc.index_in(self._words, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1, np.int32)
        cache_indices[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._remember(dict_encoded.dictionary.take(misses))
        return cache_indices[dict_encoded.indices.to_numpy()]

    def _remember(self, words: pa.Array) -> None:
        word_bytes = Units.of_bytes(words)
        ids = np.concatenate([self._ids(""), *map(self._ids, self._joined(word_bytes))])
        ends = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), word_bytes.firsts[1:]
        )
        self._words = pa.concat_arrays([self._words, words])
        self._offsets = np.append(self._offsets, len(self._word_ids) + ends)
        self._word_ids = np.append(self._word_ids, ids)

    def _joined(self, words: Units) -> list[str]:
        """Concatenate words into fewer strings.

        A word can be appended to the previous one only if it starts with its own separator.
        """
        starts = words.firsts[:-1]
        has_separator = np.isin(words.data[starts], list(b" \n")) & (words.lengths > 1)
        can_append = (
            has_separator & self._opens_word[words.data.take(starts + 1, mode="clip")]
        )
        can_append[
            [
                chunk.start
                for chunk in bounded_slices(words.lengths, _MAX_BYTES_PER_CALL)
            ]
        ] = False
        joined = to_binary_array(words.data, np.append(starts[~can_append], len(words)))
        return joined.cast(pa.large_string()).to_pylist()

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._word_ids, self._offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)


def _preserves_word_boundaries(config: dict) -> bool:
    """Return whether tokens reproduce the input bytes exactly and never cross a word start."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or set(token["content"]) & set(WHITESPACE)
            for token in config["added_tokens"]
        )
    )
