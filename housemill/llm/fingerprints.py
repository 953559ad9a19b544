"""Bottom-k sketches of word shingles, using only built-in Spark SQL functions.

A sketch is the sorted array of a text's smallest distinct shingle hashes. It contains every shingle
up to its largest hash, so it is a random sample that is consistent across texts (Broder, "On the
Resemblance and Containment of Documents", 1997). A sketch with fewer than k hashes holds the
entire shingle set, so estimates from such sketches are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    conv,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from housemill.operators.ordering import top_per_key
from housemill.runtime import spread

# Hashes use 63 bits so that their numeric and hexadecimal sort orders match.
_MAX_HASH = (1 << 63) - 1
_HASH_DIGITS = 16

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def _given(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), func)[0]


@dataclass(frozen=True)
class BottomK:
    """Builds sketches of ``size`` hashes over shingles of ``shingle_words`` lowercased words.

    Jaccard estimates have an error of at most about ``0.5 / sqrt(size)``, and distinct counts have
    a relative error of about ``1 / sqrt(size)``. Texts are processed in chunks of ``part_shingles``
    shingles, which bounds each sort without affecting the result. Only sketches built with the
    same settings can be combined.
    """

    size: int = 128
    shingle_words: int = 5
    part_shingles: int = 4096

    def __post_init__(self) -> None:
        if self.size < 2 or min(self.shingle_words, self.part_shingles) < 1:
            raise ValueError(
                "A sketch needs two hashes, a shingle a word and a part a shingle."
            )

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two sketches. The result equals the sketch of the union of their shingle sets."""
        return F.slice(sort_array(array_union(left, right)), 1, self.size)

    def sketch(self, text: Column | str) -> Column:
        """Sketch a text. One shorter than a shingle yields one shingle, or none if it is blank."""

        def sketch_words(words: Column) -> Column:
            last_start = greatest(F.size(words) - (self.shingle_words - 1), lit(1))

            def hash_shingle(start: Column) -> Column:
                shingle = F.slice(words, start, self.shingle_words)
                return shiftrightunsigned(xxhash64(shingle), 1)

            def merge_chunk(acc: Column, start: Column) -> Column:
                positions = sequence(
                    start, least(start + (self.part_shingles - 1), last_start)
                )
                return self.merge(acc, transform(positions, hash_shingle))

            empty_sketch = array().cast("array<bigint>")
            chunk_starts = sequence(lit(1), last_start, lit(self.part_shingles))
            merged = aggregate(chunk_starts, empty_sketch, merge_chunk)
            return when(F.size(words) > 0, merged).otherwise(empty_sketch)

        return _given(
            regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0), sketch_words
        )

    def _seen_by(self, sketch: Column, other: Column) -> Column:
        """Count the hashes in ``sketch`` at or below the sampling threshold of ``other``."""
        threshold = coalesce(get(other, self.size - 1), lit(_MAX_HASH))
        return _given(
            threshold, lambda limit: F.size(F.filter(sketch, lambda h: h <= limit))
        )

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two shingle sets. Returns 1 if both are empty."""
        sampled = self._seen_by(left, right) + self._seen_by(right, left)
        overlap = F.size(array_intersect(left, right))
        return coalesce(_given(overlap, lambda n: try_divide(n, sampled - n)), lit(1.0))

    def containment(self, part: Column, whole: Column) -> Column:
        """Estimate the fraction of ``part``'s shingles that are in ``whole``, or 1 if it has none.

        Returns null if ``whole`` is so much larger that every hash in ``part`` exceeds its
        sampling threshold.
        """
        fraction = try_divide(
            F.size(array_intersect(part, whole)), self._seen_by(part, whole)
        )
        return when(F.size(part) == 0, 1.0).otherwise(fraction)

    def distinct_shingles(self, sketch: Column) -> Column:
        """Return an unbiased cardinality estimate from the k-th smallest hash (Beyer et al.)."""
        sampled_fraction = (get(sketch, self.size - 1) + 1.0) / float(_MAX_HASH)
        return coalesce(
            (self.size - 1) / sampled_fraction, F.size(sketch).cast("double")
        )


def to_fingerprint(sketch: Column | str) -> Column:
    """Encode a sketch as a string with 16 lowercase hexadecimal digits per hash."""
    hex_hashes = transform(sketch, lambda h: lpad(F.hex(h), _HASH_DIGITS, "0"))
    return lower(array_join(hex_hashes, ""))


def from_fingerprint(fingerprint: Column | str) -> Column:
    """Decode a string produced by :func:`to_fingerprint` back into a sketch."""
    hex_hashes = regexp_extract_all(fingerprint, lit(f".{{{_HASH_DIGITS}}}"), 0)
    return transform(hex_hashes, lambda h: conv(h, 16, 10).cast("bigint"))


def _add_fingerprint_columns(sketches: DataFrame, bottom_k: BottomK) -> DataFrame:
    count = bottom_k.distinct_shingles(col("sketch"))
    return sketches.withColumns(
        {"fingerprint": to_fingerprint("sketch"), "n_shingles": count}
    )


def fingerprint_documents(docs: DataFrame, bottom_k: BottomK = BottomK()) -> DataFrame:
    """Return each row's ``doc_id``, ``sketch``, hex ``fingerprint`` and estimated ``n_shingles``.

    Null, empty and whitespace-only texts get an empty sketch. Long texts are not truncated. Rows
    are sketched independently, so null ids and duplicate rows pass through, identical texts get
    identical fingerprints, and empty input produces empty output. Other columns are ignored.
    """
    texts = spread(docs.select("doc_id", "text"))
    return _add_fingerprint_columns(
        texts.select("doc_id", bottom_k.sketch("text").alias("sketch")), bottom_k
    )


def merge_fingerprints(
    sketches: DataFrame, keys: Sequence[str], bottom_k: BottomK = BottomK()
) -> DataFrame:
    """Group by ``keys`` and merge the ``sketch`` column, for example across the pages of a site.

    Returns the keys and the sketch columns of :func:`fingerprint_documents`. Null keys form a
    group, and null sketches count as empty. Each task emits at most k hashes per group.
    """
    hashes = sketches.select(
        struct(*keys).alias("key"), explode_outer("sketch").alias("hash")
    )
    min_hashes = top_per_key(
        hashes.distinct(), ["key"], [asc_nulls_last("hash")], bottom_k.size
    )
    merged = min_hashes.groupBy("key").agg(
        sort_array(collect_list("hash")).alias("sketch")
    )
    return _add_fingerprint_columns(merged, bottom_k).selectExpr(
        "key.*", "* except (key)"
    )
