"""Encode many texts with a ``tokenizers`` vocabulary, each distinct word only once.

A byte-level tokenizer first splits a text by a pattern and never merges across those splits. Some
of them are certain from two bytes alone. The texts are cut there into *stretches*, mostly single
words, and the library encodes the distinct ones, which are a small part of a large batch.
"""

from __future__ import annotations

import json
import os
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from kinerank.llm.support import arrays
from kinerank.llm.support.batches import text_slices
from kinerank.llm.support.columns import WHITE_SPACE
from kinerank.llm.support.vocabularies import vocabulary_file

TOKENIZER_FILE = "byte_bpe_50k.json"

_BYTES = np.arange(256)
_IS_SPACE = np.isin(_BYTES, list(WHITE_SPACE.encode()))
# In UTF-8, all white space beyond ASCII starts with one of these four bytes.
_IS_NON_SPACE = (_BYTES > ord(" ")) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = (_BYTES >= ord("a")) & (_BYTES <= ord("z"))
_IS_PUNCTUATION = np.isin(_BYTES, list(b".,;:!?"))
_SEGMENTS_PER_TEXT = 256


class Encoder:
    """Gives the ids that the tokenizer of a JSON file gives without added special tokens.

    The file's own truncation and padding are switched off. A tokenizer that is not plain byte-level
    BPE gets every text whole. The ids of the first ``memory`` distinct stretches are kept for later
    batches; the frequent words are among them.
    """

    def __init__(self, tokenizer: str = TOKENIZER_FILE, memory: int = 600_000):
        self._memory = memory
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))
        self._definition = vocabulary_file(tokenizer).read_text("utf-8")
        definition = json.loads(self._definition)
        self._can_cut = _is_standard_byte_level(definition)
        # Added tokens are taken out first, so the white space before one ends a text.
        added = [token["content"].encode()[0] for token in definition["added_tokens"]]
        self._opens_word = _IS_NON_SPACE & ~np.isin(_BYTES, added)

    def encode(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each text, as ragged data; a null text has none."""
        content, bounds = arrays.from_strings(texts)
        if not self._can_cut or not len(content):
            return self._encode_whole(content, bounds)
        stretches, firsts = self._cut(content, bounds)
        encoded = self._remembered(stretches)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[firsts].astype(
            np.int64
        )

    def _cut(
        self, content: np.ndarray, bounds: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """The stretches, and the offsets of each text's among them."""
        is_cut = np.zeros(len(content) + 1, bool)
        is_cut[:-1] = self._leads_word(content)
        letters, pauses = (
            arrays.translate_bytes(table, content)
            for table in (_IS_LETTER, _IS_PUNCTUATION)
        )
        is_cut[1:-1] |= letters[:-1] & pauses[1:]
        is_cut[bounds] = True
        # What follows the last byte of a text belongs to the next one, and proves nothing.
        is_cut[np.setdiff1d(bounds[bounds > 0] - 1, bounds)] = False
        cuts = np.flatnonzero(is_cut)
        return arrays.to_binary(content, cuts), np.searchsorted(cuts, bounds)

    def _remembered(self, stretches: pa.Array) -> pa.ListArray:
        """The ids of each stretch. The library sees only those that no earlier batch has left."""
        n_known = len(self._known)
        coded = pa.concat_arrays([self._known, stretches]).dictionary_encode()
        ids = self._known_ids
        if len(coded.dictionary) > n_known:
            ids = pa.concat_arrays(
                [ids, self._encode_stretches(coded.dictionary[n_known:])]
            )
        self._known, self._known_ids = (
            coded.dictionary[: self._memory],
            ids[: self._memory],
        )
        return ids.take(coded.indices[n_known:])

    def _leads_word(self, content: np.ndarray) -> np.ndarray:
        """Whether each byte is the last white space before a word, where the pattern splits."""
        opens_word = arrays.translate_bytes(self._opens_word, content[1:])
        return arrays.translate_bytes(_IS_SPACE, content) & np.append(opens_word, False)

    def _encode_stretches(self, stretches: pa.Array) -> pa.ListArray:
        """A word with its leading space is split from whatever it follows, so many share a text."""
        content, bounds = arrays.from_strings(stretches)
        follows = self._leads_word(content)[bounds[:-1]] & (np.diff(bounds) > 1)
        follows[::_SEGMENTS_PER_TEXT] = False
        ids, _ = self._encode_whole(
            content, np.append(bounds[:-1][~follows], len(content))
        )
        offsets = np.searchsorted(
            arrays.lengths_to_offsets(self._token_bytes[ids]), bounds
        )
        return pa.ListArray.from_arrays(offsets, ids)

    def _encode_whole(
        self, content: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        texts = arrays.to_binary(content, bounds).view(pa.string())
        encode = self._tokenizer.encode_batch_fast
        ids = [
            np.array(encoding.ids, np.uint32)
            for part in text_slices(texts, 1 << 16)
            for encoding in encode(texts[part].to_pylist(), add_special_tokens=False)
        ]
        lengths = np.fromiter(map(len, ids), np.int64)
        return np.concatenate(
            [np.zeros(0, np.uint32), *ids]
        ), arrays.lengths_to_offsets(lengths)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The bytes of text behind each id. The vocabulary writes one character for each."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            lengths[token_id] = len(token.content.encode())
        return lengths


def _is_standard_byte_level(definition: dict) -> bool:
    """Whether texts are split by the standard pattern, and every byte ends up in one token."""

    def is_plain(token: dict) -> bool:
        spelling = np.frombuffer(token["content"].encode(), np.uint8)
        reaches_out = token["lstrip"] or token["rstrip"] or token["single_word"]
        return not (
            reaches_out or _IS_SPACE[spelling].any() or _IS_PUNCTUATION[spelling].any()
        )

    splitter = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= len(_BYTES)
        and all(map(is_plain, definition["added_tokens"]))
    )
