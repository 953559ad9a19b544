"""Encode texts as token IDs using a ``tokenizers`` file."""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from itertools import pairwise
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# ASCII letters and digits, plus UTF-8 lead bytes that never start a whitespace character.
_WORD_START_BYTES = (ascii_letters + digits).encode() + bytes(
    [*range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)

_WORDS_PER_LINE = 50
_LINES_PER_CALL = 256
_CACHE_BYTES = 32 << 20


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to the byte-level BPE in ``TOKENIZER_DIR``.

    The contents are serialised with the job, so only the driver needs access to the file.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    with open(path, encoding="utf-8") as file:
        return file.read()


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return byte lengths indexed by token ID, or ``None`` if tokens may cross word boundaries."""
    pre_tokenizer = tokenizer.pre_tokenizer
    vocabulary = tokenizer.get_vocab()
    added_tokens_are_safe = all(
        token.content.isascii()
        and not (token.lstrip or token.rstrip or re.search(r"^\w|[ .,]", token.content))
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    if not (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and vocabulary.keys() >= set(ByteLevel.alphabet())
        and added_tokens_are_safe
    ):
        return None
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return lengths


def _byte_pair_mask(data: bytes, first_bytes: bytes, second_bytes: bytes) -> np.ndarray:
    """Return a mask of offsets where a byte in ``first_bytes`` precedes one in ``second_bytes``.

    The mask has one extra entry for the end offset.
    """

    def match_bytes(byte_set: bytes) -> np.ndarray:
        table = bytes(byte in byte_set for byte in range(256))
        return np.frombuffer((data + bytes(2)).translate(table), bool)

    return match_bytes(first_bytes)[:-1] & match_bytes(second_bytes)[1:]


class TextEncoder:
    """Produces the same IDs as the tokenizer, without added special tokens, padding or truncation.

    When the tokenizer allows it, IDs are cached per word and only cache misses are tokenized, which
    is several times faster on natural text.
    """

    def __init__(self, tokenizer_json: str):
        # Avoid oversubscription: Spark allocates the other cores to other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._sizes = _token_byte_lengths(self._tokenizer)
        self._forget()

    def _forget(self) -> None:
        self._known_words = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token IDs of each text. Invalid UTF-8 is decoded as replacement characters."""
        if self._sizes is None:
            return self._encode_each(texts)
        texts = [text.decode(errors="replace").encode() for text in texts]
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = _byte_pair_mask(data, b" ", _WORD_START_BYTES)
        is_boundary[1:] |= _byte_pair_mask(data, ascii_letters.encode(), b".,")[:-1]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        token_offsets = ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return np.split(ids.values.to_numpy(), token_offsets[1:-1])

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token IDs of distinct words, encoding and caching any misses."""
        if self._known_words.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            self._forget()
        cache_idx = (
            pc.index_in(words, self._known_words).fill_null(-1).to_numpy().copy()
        )
        misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known_words) + np.arange(len(misses))
        if len(misses):
            self._known_words = pa.concat_arrays([self._known_words, misses])
            self._known_ids = pa.concat_arrays(
                [self._known_ids, self._encode_words(misses)]
            )
        return self._known_ids.take(cache_idx)

    def _encode_each(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        ids = []
        for start in range(0, len(texts), _LINES_PER_CALL):
            batch = [
                text.decode("utf-8", "replace")
                for text in texts[start:][:_LINES_PER_CALL]
            ]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids += [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words batched into lines, then split the IDs by word using token byte lengths."""
        offsets = np.frombuffer(words.buffers()[1], np.int32, len(words) + 1)
        data = words.buffers()[2].to_pybytes()[: offsets[-1]]
        is_line_start = ~_byte_pair_mask(data, b" ", _WORD_START_BYTES)[offsets]
        is_line_start[::_WORDS_PER_LINE] = True
        lines = [
            data[start:end] for start, end in pairwise(offsets[is_line_start].tolist())
        ]
        ids = np.concatenate(self._encode_each(lines))
        token_offsets = np.searchsorted(np.cumsum(self._sizes[ids]), offsets, "right")
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)
