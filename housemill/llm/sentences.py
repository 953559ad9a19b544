"""Splits texts into sentences, each represented as a set of lower-case words."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from housemill.llm.arrays import TextBuffer, enumerate_items, is_run_start

# Longer sentences and words are split into chunks, which bounds their size without dropping data.
MAX_SENTENCE_WORDS = 24
MAX_WORD_BYTES = 48

_LETTERS = (ascii_lowercase + digits).encode() + bytes(range(128, 256))
_SENTENCE_TERMINATORS = b".!?\n"
_FILLERS = list(b"*_-~^")
_SENTENCE_BREAK = re.compile(rb"[.!?\n]\s")


def _lower_case(raw_texts: Sequence[bytes]) -> TextBuffer:
    return TextBuffer(
        [text.decode(errors="replace").lower().encode() for text in raw_texts]
    )


def _split_at_offsets(letters: np.ndarray, offsets: np.ndarray) -> pa.Array:
    boundaries = np.r_[offsets, len(letters)].astype(np.int32)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(letters)]
    return pa.Array.from_buffers(pa.binary(), len(offsets), buffers)


def _find_letter_runs(
    texts: TextBuffer,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return all letters, each letter run's start and end offsets, and whether it starts a word.

    Runs separated by one filler character (``id*iot``) are merged into one word, as are single
    letters separated by any one character other than a newline (``i d i o t``).
    """
    data = np.frombuffer(texts.data, np.uint8)
    is_letter = texts.marks(_LETTERS)
    edges = np.flatnonzero(is_letter[1:] != is_letter[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    lengths = ends - starts
    separators = data[ends[:-1]]
    is_spelled_out = (
        (lengths[:-1] == 1) & (lengths[1:] == 1) & (separators != ord("\n"))
    )
    is_word_start = np.ones(len(starts), bool)
    is_word_start[1:] = (starts[1:] - ends[:-1] > 1) | ~(
        is_spelled_out | np.isin(separators, _FILLERS)
    )
    return data[is_letter], starts, ends, is_word_start


def _tokenize(texts: TextBuffer) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the words, their start offsets, and whether each follows a sentence terminator."""
    letters, starts, ends, is_word_start = _find_letter_runs(texts)
    follows_terminator = np.zeros(len(starts) + 1, bool)
    follows_terminator[
        np.searchsorted(starts, np.flatnonzero(texts.marks(_SENTENCE_TERMINATORS)))
    ] = True

    lengths = ends - starts
    first_runs = np.flatnonzero(is_word_start)
    offsets = (np.cumsum(lengths) - lengths)[first_runs]
    word_idx, chunk_idx = enumerate_items(
        -(-np.diff(offsets, append=len(letters)) // MAX_WORD_BYTES)
    )
    words = _split_at_offsets(letters, offsets[word_idx] + chunk_idx * MAX_WORD_BYTES)
    return (
        words,
        starts[first_runs[word_idx]],
        follows_terminator[first_runs[word_idx]] & (chunk_idx == 0),
    )


def _repeated_char_variants(word: bytes, repeats: int) -> set[bytes]:
    """Return the word and all its variants with up to ``repeats`` duplicated characters."""
    variants = {word.decode(errors="surrogateescape")}
    for _ in range(repeats):
        variants |= {
            variant[: i + 1] + variant[i:]
            for variant in variants
            for i in range(len(variant))
        }
    return {variant.encode(errors="surrogateescape") for variant in variants}


class SplitWordMatcher:
    """Matches ``words`` split by spaces or other separators, as in ``stu pid`` or ``id.io#t``.

    A match may also contain up to ``repeats`` duplicated characters, as in ``stuu pid``. Its
    spelling is its fragments joined by single spaces. Spellings in ``allowlist`` are ignored, as
    are matches that cross a sentence boundary (a terminator followed by whitespace).
    """

    def __init__(
        self,
        words: Iterable[bytes] = (),
        allowlist: Iterable[bytes] = (),
        repeats: int = 0,
    ):
        self.words = sorted(words, key=len)
        self.harmless = frozenset(allowlist)
        self._plain = {
            variant: word
            for word in self.words
            for variant in _repeated_char_variants(word, repeats)
        }
        prefixes = {
            variant[:end] for variant in self._plain for end in range(1, len(variant))
        }
        self._whole = pa.array(list(self._plain), pa.binary())
        self._beginnings = pa.array(prefixes, pa.binary())

    def _find(self, texts: TextBuffer) -> Iterator[tuple[int, int, int, bytes]]:
        """Yield each split word's text index, start and end buffer offsets, and spelling."""
        letters, starts, ends, is_word_start = _find_letter_runs(texts)
        lengths = ends - starts
        fragments = _split_at_offsets(letters, np.cumsum(lengths) - lengths)
        text_idx = np.r_[np.searchsorted(texts.ends, starts), -1]
        word_idx = np.cumsum(is_word_start)
        last_idx = np.arange(len(fragments))
        candidates = fragments
        num_gaps = 0
        while len(last_idx):
            can_extend = np.asarray(pc.is_in(candidates, self._beginnings)) & (
                text_idx[last_idx] == text_idx[last_idx + 1]
            )
            last_idx = last_idx[can_extend] + 1
            num_gaps = num_gaps + 1
            candidates = pc.binary_join_element_wise(
                candidates.filter(can_extend), fragments.take(last_idx), b""
            )
            is_split = np.asarray(pc.is_in(candidates, self._whole)) & (
                word_idx[last_idx - num_gaps] != word_idx[last_idx]
            )
            for i in last_idx[is_split].tolist():
                start, end = starts[i - num_gaps], ends[i]
                spelling = b" ".join(fragments[i - num_gaps : i + 1].to_pylist())
                if not (
                    spelling in self.harmless
                    or _SENTENCE_BREAK.search(texts.data[start:end])
                ):
                    yield text_idx[i], start, end, spelling

    def spellings(self, raw_texts: Sequence[bytes]) -> set[bytes]:
        """Return the distinct split-word spellings found in the texts."""
        return {spelling for *_, spelling in self._find(_lower_case(raw_texts))}

    def close(self, raw_texts: Sequence[bytes]) -> dict[int, bytes]:
        """Rejoin split words and return only the affected texts, lower-cased and keyed by index."""
        texts, rejoined = _lower_case(raw_texts), {}
        for text_idx, matches in groupby(
            sorted(self._find(texts)), lambda match: match[0]
        ):
            parts, cursor = [], texts.starts[text_idx]
            for _, start, end, spelling in matches:
                parts += [
                    texts.data[cursor:start],
                    self._plain[spelling.replace(b" ", b"")],
                ]
                cursor = max(cursor, end)
            rejoined[text_idx] = b" ".join(
                [*parts, texts.data[cursor : texts.ends[text_idx]]]
            )
        return rejoined


class Sentences:
    """The dictionary-encoded sentences of a batch of texts.

    ``vocabulary`` lists the distinct words. ``members`` is a flat array of each sentence's word
    ids, ``firsts`` holds each sentence's offset into it, and ``text`` holds its source text index.
    """

    def __init__(self, raw_texts: Sequence[bytes]):
        texts = _lower_case(raw_texts)
        words, starts, follows_terminator = _tokenize(texts)
        encoded = words.dictionary_encode()
        self.vocabulary: list[bytes] = encoded.dictionary.to_numpy(False).tolist()

        _, positions = enumerate_items(
            np.diff(np.flatnonzero(follows_terminator), append=len(words))
        )
        is_sentence_start = positions % MAX_SENTENCE_WORDS == 0
        self.text = np.searchsorted(texts.ends, starts[is_sentence_start])
        keys = np.sort(np.cumsum(is_sentence_start) << 32 | encoded.indices.to_numpy())
        keys = keys[is_run_start(keys)]
        self.members = keys & 0xFFFFFFFF
        self.firsts = np.flatnonzero(is_run_start(keys >> 32))
        self.sizes = np.diff(self.firsts, append=len(keys))

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, indexed by word id, over each sentence."""
        return np.add.reduceat(word_values[self.members], self.firsts)

    def highest(self, values: np.ndarray, k: int) -> np.ndarray:
        """Return the indices of each text's top ``k`` sentences by value."""
        order = np.lexsort((-values, self.text))
        return order[enumerate_items(np.bincount(self.text))[1] < k]

    def words_of(self, indices: np.ndarray) -> list[bytes]:
        """Return the words of the sentences at ``indices``, concatenated in that order."""
        sentence_idx, positions = enumerate_items(self.sizes[indices])
        word_ids = self.members[self.firsts[indices][sentence_idx] + positions]
        return [self.vocabulary[word_id] for word_id in word_ids.tolist()]

    def text_words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, word id) pairs as two arrays, sorted by text."""
        keys = np.sort(np.repeat(self.text, self.sizes) << 32 | self.members)
        keys = keys[is_run_start(keys)]
        return keys >> 32, keys & 0xFFFFFFFF
