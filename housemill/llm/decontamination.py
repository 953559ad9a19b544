"""Detects benchmark contamination in documents with a prefix-filtered set join.

A benchmark window is a set of word shingles, each at a known offset. A document span can contain
the window only if it has all of them, so when the set is ordered by corpus frequency, the prefix
filter needs only its rarest shingle. Documents are joined to the windows on that shingle. Length
and position filters then locate the candidate span, and its words are verified against the window
(Xiao, Wang, Lin and Yu, "Efficient Similarity Joins", 2008).

A bounded-size Bloom filter drops shingles that are not in the benchmark before any shuffle. The
texts are read twice and never shuffled, and neither table is collected. Windows that belong to the
same items share a key, so a prompt common to thousands of items joins each document only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    inline,
    least,
    lit,
    posexplode,
    struct,
)

from housemill.functions.identity import fingerprint
from housemill.llm.arrays import (
    TextBuffer,
    WordTokens,
    iter_blocks,
    enumerate_items,
    ngram_hashes,
    to_list_column,
    append_columns,
)
from housemill.llm.corpus import select_bodies, encode_utf8, drop_by_row_key
from housemill.operators.joins import lookup_join, salted_lookup_join
from housemill.runtime import ScratchScope, spread, stage

SHINGLE_WORDS = 5

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = bytes(set(range(128)) - set((ascii_lowercase + digits).encode()))
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))

# The Bloom filter is at most 32 MB. A shingle sets four bits in one cell, chosen by these shifts.
_MAX_BLOOM_CELLS = 1 << 22
_BLOOM_SHIFTS = (40, 46, 52, 58)

_WINDOW_SCHEMA = "item_id string, window binary, size bigint, shingles array<bigint>"
_PROBE_SCHEMA = (
    "doc_id bigint, row_key binary, n_words bigint, "
    "probes array<struct<shingle: bigint, position: bigint, lead: bigint, context: binary>>"
)


@dataclass(frozen=True)
class _BloomFilter:
    """A Bloom filter over a table of shingles. ``widths`` lists the shingle lengths in words."""

    cells: np.ndarray
    widths: list[int]

    @classmethod
    def of(cls, shingles: DataFrame) -> _BloomFilter:
        width = least("size", lit(SHINGLE_WORDS))
        count, widths = shingles.agg(F.count("*"), collect_set(width)).first()
        num_cells = min(8 << count.bit_length(), _MAX_BLOOM_CELLS)
        mask_sql = " | ".join(
            f"(1L << int(shingle >> {shift} & 63))" for shift in _BLOOM_SHIFTS
        )
        cell = expr(f"shingle & {num_cells - 1}").alias("cell")
        cell_masks = (
            shingles.groupBy(cell).agg(expr(f"bit_or({mask_sql}) bits")).toArrow()
        )
        cells = np.zeros(num_cells, np.int64)
        cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        return cls(cells, sorted(widths))

    def sift(self, words: WordTokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingles that pass the filter and their start word indices, in word order."""
        text_ends = np.repeat(words.firsts + words.counts, words.counts)
        shingles = [np.empty(0, np.int64)]
        positions = [np.empty(0, np.int64)]
        for width in self.widths:
            hashes = ngram_hashes(words.hashes, width).view(np.int64)
            masks = np.bitwise_or.reduce(
                [1 << (hashes >> shift & 63) for shift in _BLOOM_SHIFTS]
            )
            starts = np.flatnonzero(
                self.cells[hashes & (len(self.cells) - 1)] & masks == masks
            )
            starts = starts[starts + width <= text_ends[starts]]
            shingles.append(hashes[starts])
            positions.append(starts)
        order = np.argsort(np.concatenate(positions))
        return np.concatenate(shingles)[order], np.concatenate(positions)[order]


def _tokenize(raw_texts: list[bytes]) -> tuple[TextBuffer, WordTokens]:
    texts = TextBuffer([text.lower().translate(_TO_SPACES) for text in raw_texts])
    return texts, WordTokens(texts)


def _join_word_ranges(
    texts: TextBuffer, words: WordTokens, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Join the words of each range with single spaces."""
    spans = zip(*(offsets.tolist() for offsets in words.extent(starts, ends)))
    return pa.array(
        [b" ".join(texts.data[start:end].split()) for start, end in spans], pa.binary()
    )


def _extract_item_windows(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, raw_texts in iter_blocks(batches):
        texts, words = _tokenize(raw_texts)
        sizes = np.minimum(words.counts, length)
        for size in np.unique(sizes[sizes > 0]).tolist():
            item_idx, positions = enumerate_items(
                np.where(sizes == size, words.counts - size + 1, 0)
            )
            starts = words.firsts[item_idx] + positions
            width = min(size, SHINGLE_WORDS)
            offsets = np.arange(size - width + 1)
            shingles = ngram_hashes(words.hashes, width).view(np.int64)[
                starts[:, None] + offsets
            ]
            yield append_columns(
                rows.take(item_idx),
                window=_join_word_ranges(texts, words, starts, starts + size),
                size=np.full(len(item_idx), size),
                shingles=to_list_column(
                    shingles.ravel(), [len(offsets)] * len(item_idx)
                ),
            )


def _distinct_windows(items: DataFrame, length: int) -> DataFrame:
    """Return each distinct ``window`` with its ``items`` and ``owners``, a hash of that list."""
    return (
        items.mapInArrow(partial(_extract_item_windows, length), _WINDOW_SCHEMA)
        .groupBy("window", "size", "shingles")
        .agg(expr("sort_array(collect_set(item_id)) items"))
        .withColumn("owners", fingerprint(["items"]))
    )


def _count_shingles(
    sieve: _BloomFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, raw_texts in iter_blocks(batches):
        shingles, counts = np.unique(
            sieve.sift(_tokenize(raw_texts)[1])[0], return_counts=True
        )
        yield pa.record_batch({"shingle": shingles, "count": counts})


def _probe(
    sieve: _BloomFilter, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each row's candidate prefix shingles, with enough context to verify any window."""
    for rows, raw_texts in iter_blocks(batches):
        texts, words = _tokenize(raw_texts)
        shingles, starts = sieve.sift(words)
        text_idx = np.searchsorted(words.firsts, starts, "right") - 1
        positions = starts - words.firsts[text_idx]
        lead = np.minimum(positions, max(length - SHINGLE_WORDS, 0))
        trail = np.minimum(words.counts[text_idx] - positions, length)
        probes = pa.StructArray.from_arrays(
            [
                shingles,
                positions,
                lead,
                _join_word_ranges(texts, words, starts - lead, starts + trail),
            ],
            ["shingle", "position", "lead", "context"],
        )
        probe_counts = np.bincount(text_idx, minlength=len(rows))
        yield append_columns(
            rows, n_words=words.counts, probes=to_list_column(probes, probe_counts)
        )


def _select_prefixes(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each ``window``, ``size`` and ``owners`` with its rarest ``shingle`` and ``offset``."""
    window_cols = ["window", "size", "owners"]
    window_shingles = windows.select(
        *window_cols, posexplode("shingles").alias("offset", "shingle")
    )
    count_fn = partial(_count_shingles, _BloomFilter.of(window_shingles))
    partial_counts = texts.select("body").mapInArrow(
        count_fn, "shingle bigint, count bigint"
    )
    frequencies = partial_counts.groupBy("shingle").agg(
        F.sum("count").alias("frequency")
    )
    sort_key = struct(coalesce("frequency", lit(0)), "shingle", "offset")
    return (
        salted_lookup_join(window_shingles, frequencies, ["shingle"], ["window"])
        .groupBy(*window_cols)
        .agg(F.min(sort_key).alias("rarest"))
        .select(*window_cols, "rarest.shingle", "rarest.offset")
    )


def _find_occurrences(doc_probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the verified window matches (``places``) for each ``row_key`` and ``owners``."""
    probes = doc_probes.select("row_key", "n_words", inline("probes"))
    candidate_sql = (
        "array_join(slice(split(string(context), ' '), lead - offset + 1, size), ' ')"
    )
    return (
        salted_lookup_join(
            probes, prefixes, ["shingle"], ["row_key", "position"], "inner"
        )
        .filter("size <= n_words and position - offset + size <= n_words")
        .filter(f"if(offset <= lead, binary({candidate_sql}) = window, false)")
        .groupBy("row_key", "owners")
        .agg(expr("collect_set(struct(position - offset start, size)) places"))
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, length: int = 10
) -> DataFrame:
    """Find the words in each document that are covered by a window of a ``benchmark`` item.

    A window is ``length`` consecutive words of an item (``item_id``, ``text``), or the whole item
    if it is shorter. A-Z are lowercased, and a word is a run of ASCII letters, digits and non-ASCII
    characters. For each row, returns ``doc_id``, ``row_key``, ``n_words``, the sorted positions of
    the matched words (``hits``) and the matched item ids (``items``), sorted as strings.

    Null and empty texts have no words, so such items match nothing. Long texts are not truncated.
    An item with a null id produces hits but is not listed, and duplicate item ids are listed once.
    Duplicate documents get the same result, and document ids may be null. Other columns are
    ignored. An empty benchmark produces no matches.
    """
    if length < 1:
        raise ValueError("A window must have a positive length.")
    texts = spread(select_bodies(docs))
    items = benchmark.select(
        col("item_id").cast("string"), encode_utf8("text").alias("body")
    )
    with ScratchScope(docs.sparkSession) as scope:
        windows = stage(_distinct_windows(items, length))
        prefixes = stage(_select_prefixes(texts, windows))
        doc_probes = stage(
            texts.mapInArrow(
                partial(_probe, _BloomFilter.of(prefixes), length), _PROBE_SCHEMA
            )
        )
        matches = stage(_find_occurrences(doc_probes, prefixes))

        item_lookup = windows.select("owners", "items").distinct()
        spans = matches.groupBy("row_key").agg(
            flatten(collect_list("places")).alias("places")
        )
        matched_items = (
            salted_lookup_join(
                matches.drop("places"), item_lookup, ["owners"], ["row_key"], "inner"
            )
            .select("row_key", explode("items").alias("item"))
            .groupBy("row_key")
            .agg(collect_set("item").alias("items"))
        )
        row_matches = spans.join(matched_items, "row_key", "left")
        hits_sql = (
            "flatten(transform(places, p -> sequence(p.start, p.start + p.size - 1)))"
        )
        result = lookup_join(
            doc_probes.drop("probes"), row_matches, ["row_key"]
        ).selectExpr(
            "doc_id",
            "row_key",
            "n_words",
            f"coalesce(sort_array(array_distinct({hits_sql})), array()) hits",
            "coalesce(sort_array(items), array()) items",
        )
        return scope.result(result)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, length: int = 10
) -> DataFrame:
    """Drop the rows in which :func:`find_contamination` finds a hit, preserving all columns."""
    return drop_by_row_key(
        docs, find_contamination(docs, benchmark, length).filter("size(hits) > 0")
    )
