"""Samples documents whose word distribution resembles that of a target corpus.

Word n-grams are hashed into buckets, and each bucket's gain is the log ratio of its target and
corpus frequencies. Documents are sampled without replacement by mean gain plus Gumbel noise
(Xie et al., "Data Selection for Language Models via Importance Resampling", 2023).

Texts are read twice and never shuffled. Only one count per bucket is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    sha2,
    substring,
    when,
)

from housemill.llm.arrays import TextBuffer, iter_blocks, append_columns
from housemill.llm.corpus import (
    select_bodies,
    select_by_row_key,
    configure_arrow_batch_size,
    encode_utf8,
)
from housemill.llm.crc import batch_crc32
from housemill.operators.joins import union_by_name
from housemill.operators.ordering import number_rows
from housemill.runtime import ScratchScope, spread, stage, run_in_parallel

# Gains, weights and scores are natural logs, stored as fixed-point integers in thousandths.
_SCALE = 1000

_WORD_BYTES = (ascii_lowercase + digits).encode() + bytes(range(128, 256))

# Larger blocks have a smaller fraction of distinct features to hash.
_BLOCK_BYTES = 1 << 20

_WEIGHT_SCHEMA = (
    "doc_id bigint, row_key binary, n_words bigint, n_features bigint, weight bigint"
)


@dataclass(frozen=True)
class ResamplingConfig:
    """Resampling settings. Features are n-grams of up to ``longest_run`` words.

    They are hashed into ``buckets`` buckets. ``percent`` is the percentage to sample from the
    documents that have at least ``fewest_words`` words.
    """

    buckets: int = 10_000
    longest_run: int = 2
    fewest_words: int = 20
    percent: int = 25
    seed: int = 7

    def __post_init__(self) -> None:
        if min(self.buckets, self.longest_run) < 1 or not 0 <= self.percent <= 100:
            raise ValueError(
                "Buckets and runs must be positive, and the percentage 0 to 100."
            )


def _tokenize(raw_texts: Sequence[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words with A-Z lowercased, and the index of the text that each belongs to."""
    texts = TextBuffer([text.lower() for text in raw_texts])
    in_word = texts.marks(_WORD_BYTES)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    offsets = np.r_[0, np.cumsum(boundaries[1::2] - boundaries[0::2])]
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.frombuffer(texts.data, np.uint8)[in_word]),
    ]
    words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    counts = np.diff(np.searchsorted(boundaries[0::2], texts.ends), prepend=0)
    return words.dictionary_encode(), np.repeat(np.arange(len(raw_texts)), counts)


def feature_buckets(
    texts: Sequence[bytes], resampling: ResamplingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hash buckets of all unigrams, then all bigrams, and so on.

    Each distinct n-gram is built and hashed once, and its bucket is mapped to all its occurrences.
    """
    words, text_idx = _tokenize(texts)
    vocabulary = words.dictionary
    word_ids = words.indices.to_numpy().astype(np.int64)
    ngrams, ngram_ids = vocabulary, word_ids
    for offset in range(resampling.longest_run):
        if offset:
            encoded = pc.dictionary_encode(ngram_ids[:-1] << 32 | word_ids[offset:])
            prefix_ids, last_word_ids = np.divmod(
                encoded.dictionary.to_numpy(), 1 << 32
            )
            parts = (ngrams.take(prefix_ids), vocabulary.take(last_word_ids))
            ngrams = pc.binary_join_element_wise(
                *parts, pa.scalar(b" ", pa.large_binary())
            )
            ngram_ids = encoded.indices.to_numpy().astype(np.int64)
        in_same_text = text_idx[: len(ngram_ids)] == text_idx[offset:]
        buckets = batch_crc32(ngrams).astype(np.int64) % resampling.buckets
        yield text_idx[offset:][in_same_text], buckets[ngram_ids[in_same_text]]


def _count_features(
    resampling: ResamplingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(resampling.buckets, np.int64)
    for _, texts in iter_blocks(batches, _BLOCK_BYTES):
        for _, buckets in feature_buckets(texts, resampling):
            counts += np.bincount(buckets, minlength=len(counts))
    yield pa.record_batch(
        {"bucket": np.flatnonzero(counts), "features": counts[counts > 0]}
    )


def bucket_counts(
    docs: DataFrame, resampling: ResamplingConfig = ResamplingConfig()
) -> np.ndarray:
    """Count the features in each hash bucket across the whole ``text`` column."""
    configure_arrow_batch_size(docs.sparkSession)
    texts = spread(docs.select(encode_utf8("text").alias("body")))
    partial_counts = texts.mapInArrow(
        partial(_count_features, resampling), "bucket bigint, features bigint"
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("features").alias("features"))
        .toArrow()
    )
    counts = np.zeros(resampling.buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["features"].to_numpy()
    return counts


def bucket_log_ratios(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return scaled, floored log ratios of target to corpus frequency, with add-one smoothing."""
    corpus, target = corpus + 1, target + 1
    ratios = target * float(corpus.sum()) / (corpus * float(target.sum()))
    return np.floor(_SCALE * np.log(ratios)).astype(np.int64)


def _compute_weights(
    gains: np.ndarray, resampling: ResamplingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_blocks(batches, _BLOCK_BYTES):
        total_gains = np.zeros(len(texts), np.int64)
        counts = []
        for text_idx, buckets in feature_buckets(texts, resampling):
            np.add.at(total_gains, text_idx, gains[buckets])
            counts.append(np.bincount(text_idx, minlength=len(texts)))
        weights = total_gains // np.maximum(sum(counts), 1)
        yield append_columns(
            rows, n_words=counts[0], n_features=sum(counts), weight=weights
        )


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from only the seed and ``doc_id``, so task retries are deterministic."""
    digest = sha2(concat_ws(":", lit(str(seed)), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        1 << 32
    )
    return floor(-_SCALE * log(-log(uniform)))


def rank_by_importance(
    docs: DataFrame,
    target: DataFrame,
    resampling: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``n_words``, ``n_features``, ``weight`` and ``score`` per row.

    Sampled rows get a 1-based ``rank`` by descending score, and the others a null rank. Ties are
    broken by ascending id, with nulls last. Only the ``text`` column of ``target`` is read.

    A word is a run of ASCII letters, digits and non-ASCII characters. Null and empty texts have no
    features and a weight of 0, and long texts are not truncated. Each duplicate row is counted,
    ranked and sampled separately. Rows with the same id, including null, get the same noise. An
    empty target is treated as uniform over the buckets. Other columns are ignored, and empty input
    produces empty output.
    """
    spark = docs.sparkSession
    with ScratchScope(spark) as scope:
        count_jobs = (
            partial(bucket_counts, texts, resampling) for texts in (docs, target)
        )
        weight_fn = partial(
            _compute_weights,
            bucket_log_ratios(*run_in_parallel(spark, *count_jobs)),
            resampling,
        )
        scored = stage(
            spread(select_bodies(docs))
            .mapInArrow(weight_fn, _WEIGHT_SCHEMA)
            .withColumn("score", col("weight") + _gumbel_noise(resampling.seed))
            .withColumn("copy", monotonically_increasing_id())
        )
        has_min_words = col("n_words") >= resampling.fewest_words
        eligible = scored.filter(has_min_words).selectExpr(
            "*", "-score lag", "isnull(doc_id) no_id"
        )
        sample_size = eligible.count() * resampling.percent // 100
        # Sorting on the unique "copy" column lets duplicate rows be split across partitions.
        sort_cols = ["lag", "no_id", "doc_id", "row_key", "copy"]
        ranked = number_rows(eligible, "rank", sort_cols, without=["lag", "no_id"])
        sampled = ranked.withColumn(
            "rank", when(col("rank") <= sample_size, col("rank"))
        )
        return scope.result(
            union_by_name([sampled, scored.filter(~has_min_words)]).drop("copy")
        )


def resample(
    docs: DataFrame,
    target: DataFrame,
    resampling: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return the rows that :func:`rank_by_importance` samples, preserving all columns."""
    return select_by_row_key(
        docs, rank_by_importance(docs, target, resampling).dropna(subset="rank")
    )
