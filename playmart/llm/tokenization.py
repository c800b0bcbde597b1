"""Batch tokenization using a tokenizer file in the ``tokenizers`` library format."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from playmart.llm.arrays import expand_ranges, lengths_to_offsets, pack, unpack

DEFAULT_FILE = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

# The pre-tokenization pattern that byte-level BPE tokenizers apply before merging.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# This separator cannot occur inside a word, because the word would have been split at its space.
_WORD_BREAK = "<|word break|>"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, loaded on the driver and serialized to the executors.

    Attributes:
        definition: The contents of the tokenizer file.
        ranks: Mapping from token bytes to id, if this is a plain byte-level BPE whose ids are in merge order.
        added: The ids of added tokens, which encode as a single token wherever they appear in a text.
    """

    definition: str
    ranks: dict[bytes, int] | None
    added: dict[str, int]


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a local tokenizer file; by default ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return _parse_vocabulary(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text(
            encoding="utf-8"
        )
    )


class Encoder:
    """Batch encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation or padding.

    Byte-level BPE never merges across words, so for those vocabularies each distinct word in a batch is encoded once
    with ``tiktoken``, which is many times faster. Other vocabularies, and texts that contain an added token, fall
    back to ``tokenizers``.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._tokenizer: Tokenizer | None = None
        self._merger: tiktoken.Encoding | None = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. ``texts`` must not contain nulls."""
        needs_fallback = np.full(len(texts), self._vocabulary.ranks is None)
        for token in self._vocabulary.added:
            needs_fallback |= pc.match_substring(texts, token).to_numpy(
                zero_copy_only=False
            )
        try:
            fast_result = self._encode_by_word(texts.filter(~needs_fallback))
        except ValueError:
            # tiktoken's regex engine fails on about a million consecutive whitespace characters.
            return unpack(self._encode_whole(texts), ID_TYPE)
        if not needs_fallback.any():
            return fast_result
        packed_ids = [
            pack(*fast_result),
            self._encode_whole(texts.filter(needs_fallback)),
        ]
        return unpack(
            pa.concat_arrays(packed_ids).take(
                np.argsort(np.argsort(needs_fallback, kind="stable"))
            ),
            ID_TYPE,
        )

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._vocabulary.definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        encoded = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encoded],
            pa.binary(),
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = unpack(texts)
        if not len(data):
            return np.empty(0, ID_TYPE), text_offsets
        # A space next to a visible ASCII character always starts a new match of the pre-tokenization pattern.
        is_visible = (data > 0x20) & (data < 0x7F)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1 : len(data) - 1] = (data[1:-1] == 0x20) & (
            is_visible[:-2] | is_visible[2:]
        )
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = pack(data, word_offsets).dictionary_encode()
        ids, starts, lengths = self._encode_words(words.dictionary)
        indices = words.indices.to_numpy()
        return (
            ids[expand_ranges(starts[indices], lengths[indices])],
            lengths_to_offsets(lengths[indices])[
                np.searchsorted(word_offsets, text_offsets)
            ],
        )

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode all words in one call. Return the token ids and each word's start offset and token count."""
        ranks = self._vocabulary.ranks
        separator_id = len(ranks) + len(self._vocabulary.added)
        if self._merger is None:
            self._merger = tiktoken.Encoding(
                "words",
                pat_str=_BYTE_LEVEL_SPLIT,
                mergeable_ranks=ranks,
                special_tokens={_WORD_BREAK: separator_id},
            )
        joined = (
            unpack(pc.binary_join_element_wise(words, b"", _WORD_BREAK.encode()))[0]
            .tobytes()
            .decode()
        )
        ids = self._merger.encode_to_numpy(joined, allowed_special="all")
        ends = np.flatnonzero(ids == separator_id)
        starts = np.append(0, ends[:-1] + 1)
        return ids, starts, ends - starts


@lru_cache(maxsize=1)
def _parse_vocabulary(definition: str) -> Vocabulary:
    config = json.loads(definition)
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    return Vocabulary(
        definition,
        (
            _build_byte_ranks(config["model"], added_tokens)
            if _is_plain_byte_bpe(config)
            else None
        ),
        added_tokens,
    )


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    is_dense = max(model["vocab"].values()) < len(model["vocab"])
    return (
        is_dense
        and merge_ids == sorted(set(merge_ids))
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )


def _build_byte_ranks(model: dict, added_tokens: dict[str, int]) -> dict[bytes, int]:
    """Map raw token bytes to ranks. The vocabulary stores printable bytes as is and remaps the rest from U+0100 up."""
    remapped_bytes = [
        code for code in range(256) if code == 0x20 or not chr(code).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, start=0x100))
    tokens = {
        token: rank
        for token, rank in model["vocab"].items()
        if token not in added_tokens
    }
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in tokens.items()
    }
