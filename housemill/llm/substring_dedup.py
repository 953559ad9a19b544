"""Removes long word sequences found in earlier documents, using relative Lempel-Ziv parsing.

The corpus is partitioned into reference blocks, one per anchor. Each passage is routed to its
anchor's block, so a document is factorised against every block it could match. Within a block,
passages are processed in document order and parsed against those from earlier documents.

Skewed anchors with too many passages for one block, such as those in boilerplate, get a second
pass. Their passages are repartitioned with whole windows as anchors, which cannot overflow a block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from housemill.llm.arrays import WordTokens, iter_blocks, append_columns
from housemill.llm.corpus import select_bodies
from housemill.llm.passages import (
    SPANS_ARROW_TYPE,
    SPANS_TYPE,
    WindowConfig,
    gaps,
    maximal_spans,
    map_spans_to_occurrences,
    find_shared_passages,
    with_spans,
)
from housemill.llm.relative_lz import ReferenceBlock
from housemill.runtime import ScratchScope

_MAX_RANK = (1 << 63) - 1
_SPAN_BATCH_SIZE = 10_000
_PARSED_SPAN_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "from_rank": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


def _parse_block(passages: Iterable[dict], length: int) -> Iterator[dict]:
    """Factorise each passage against all passages of lower rank. Input must be sorted by rank."""
    block = ReferenceBlock()
    pending: dict[bytes, list[bytes]] = {}
    indexed: set[bytes] = set()
    for rank, group in groupby(passages, itemgetter("rank")):
        for digest in pending.keys() - indexed:
            block.add(pending[digest])
        indexed.update(pending)
        pending = {passage["digest"]: passage["body"].split() for passage in group}
        for digest, words in pending.items():
            for start, end in maximal_spans(block.matches(words, length)):
                yield {"digest": digest, "from_rank": rank, "start": start, "end": end}


def _parse_passages(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    passages = chain.from_iterable(batch.to_pylist() for batch in batches)
    by_anchor = groupby(passages, itemgetter("anchor"))
    spans = chain.from_iterable(_parse_block(block, length) for _, block in by_anchor)
    while span_batch := list(islice(spans, _SPAN_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(span_batch, _PARSED_SPAN_SCHEMA)


def _merge_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the individual windows matched in the second pass into maximal spans."""
    for batch in batches:
        spans = [
            {
                "digest": row["row_key"],
                "from_rank": row["rank"],
                "start": start,
                "end": end,
            }
            for row in batch.to_pylist()
            for start, end in maximal_spans(row["spans"])
        ]
        yield pa.RecordBatch.from_pylist(spans, _PARSED_SPAN_SCHEMA)


def _find_copied_spans(
    texts: DataFrame, config: WindowConfig, block_passages: int
) -> DataFrame:
    """Find the spans of each ``row_key`` and ``rank`` whose windows also occur at a lower rank."""
    occurrences, passages = find_shared_passages(texts, config)
    # Parse each passage at most twice: once for its first document and once for all later ones.
    ranks = expr("explode(if(last > first, array(first, first + 1), array(first)))")
    ranked_df = passages.select(
        "anchor", "digest", "crowd", "body", ranks.alias("rank")
    )
    is_skewed = (col("crowd") > block_passages) & lit(config.gram < config.length)
    unskewed_df = ranked_df.where(~is_skewed).drop("crowd")
    sorted_df = unskewed_df.repartition("anchor").sortWithinPartitions("anchor", "rank")
    spans = sorted_df.mapInArrow(
        partial(_parse_passages, config.length), from_arrow_schema(_PARSED_SPAN_SCHEMA)
    )

    if not passages.where(is_skewed).isEmpty():
        skewed_df = ranked_df.where(is_skewed).withColumnRenamed("digest", "row_key")
        window_spans = _find_copied_spans(
            skewed_df, replace(config, gram=config.length), block_passages
        )
        grouped_spans = window_spans.groupBy("row_key", "rank").agg(
            expr("array_agg(array(start, end)) spans")
        )
        spans = spans.union(grouped_spans.mapInArrow(_merge_windows, spans.schema))
    return (
        map_spans_to_occurrences(occurrences, passages, spans)
        .where("rank >= from_rank")
        .drop("from_rank")
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_blocks(batches, 1 << 22):
        spans = list(map(maximal_spans, rows["spans"].to_pylist()))
        word_counts, deduped_texts = [], []
        for words, removed_spans in zip(map(bytes.split, texts), spans):
            word_counts.append(len(words))
            parts = (b" ".join(words[gap]) for gap in gaps(removed_spans, len(words)))
            deduped_texts.append(b" ".join(filter(None, parts)))
        yield append_columns(
            rows.select(["doc_id"]),
            n_words=pa.array(word_counts, pa.int64()),
            spans=pa.array(spans, SPANS_ARROW_TYPE),
            text=pa.array(deduped_texts, pa.binary()),
        )


def remove_copied_words(
    docs: DataFrame, length: int = 50, block_passages: int = 512
) -> DataFrame:
    """Remove every ``length``-word window that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace, and windows are matched against the original input. Returns
    each row's ``doc_id``, ``n_words``, maximal removed ``spans`` as word offsets, and remaining
    words joined by single spaces as ``text``. ``block_passages`` limits the size of a reference
    block and does not affect the result.

    Null and empty texts have no words, and long texts are not truncated. Rows with the same id are
    not deduplicated against each other, so duplicate rows get the same result. Null ids sort last.
    Extra columns are ignored, and empty input produces empty output.
    """
    texts = select_bodies(docs).withColumn("rank", coalesce("doc_id", lit(_MAX_RANK)))
    with ScratchScope(docs.sparkSession) as scope:
        copied_spans = _find_copied_spans(
            texts, WindowConfig.of(WordTokens, length), block_passages
        )
        spans = scope.result(copied_spans.drop("rank"))
    deduped_df = with_spans(texts, spans).mapInArrow(
        _remove_spans, f"doc_id bigint, n_words bigint, spans {SPANS_TYPE}, text binary"
    )
    return deduped_df.withColumn("text", col("text").cast("string"))
