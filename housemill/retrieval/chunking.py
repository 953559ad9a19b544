"""Splits text into overlapping chunks at paragraph, line and word boundaries."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, posexplode

from housemill.retrieval.documents import CHUNK_OVERLAP, CHUNK_SIZE

# The characters with Unicode's White_Space property.
_WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)

_CHUNK_LIST_TYPE = pa.list_(
    pa.struct({"start_offset": pa.int32(), "chunk": pa.string()})
)


@dataclass(frozen=True)
class RecursiveTextSplitter:
    """Splits text into chunks of at most ``size`` code points that overlap by at most ``overlap``.

    The text is split before each occurrence of the first of the ``separators``. Consecutive
    segments shorter than a chunk are merged greedily. Longer segments are split recursively on the
    remaining separators, falling back to individual characters.
    """

    size: int = CHUNK_SIZE
    overlap: int = CHUNK_OVERLAP
    separators: Sequence[str] = ("\n\n", "\n", " ")

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.size:
            raise ValueError(
                "The overlap must be at least 0 and less than the chunk size."
            )

    def _pack(self, boundaries: Sequence[int]) -> Iterator[tuple[int, int]]:
        """Merge segments into spans, each starting as early as the overlap and next segment allow."""
        first = last = 0
        while last < len(boundaries) - 1:
            min_start = max(
                boundaries[last] - self.overlap, boundaries[last + 1] - self.size
            )
            first = bisect_left(boundaries, min_start, first, last)
            last = bisect_right(boundaries, boundaries[first] + self.size) - 1
            yield boundaries[first], boundaries[last]

    def _spans(
        self, text: str, start: int, end: int, depth: int
    ) -> Iterator[tuple[int, int]]:
        if depth == len(self.separators):
            yield from self._pack(range(start, end + 1))
            return
        matches = re.compile(re.escape(self.separators[depth])).finditer(
            text, start, end
        )
        boundaries = [start]
        for boundary in (*(match.start() for match in matches), end):
            if boundary - boundaries[-1] >= self.size:
                yield from self._pack(boundaries)
                yield from self._spans(text, boundaries[-1], boundary, depth + 1)
                boundaries = []
            boundaries.append(boundary)
        yield from self._pack(boundaries)

    def split(self, text: str) -> Iterator[tuple[int, str]]:
        """Yield the start offset and whitespace-trimmed text of each non-blank chunk."""
        for start, end in self._spans(text, 0, len(text), 0):
            if chunk := text[start:end].lstrip(_WHITE_SPACE):
                yield end - len(chunk), chunk.rstrip(_WHITE_SPACE)


def split_into_chunks(
    df: DataFrame,
    text_col: str,
    splitter: RecursiveTextSplitter = RecursiveTextSplitter(),
) -> DataFrame:
    """Replace ``text_col`` with ``chunk_no``, ``start_offset`` and ``chunk``, one row per chunk.

    Only whitespace is dropped, and a word is never split if it fits in a chunk together with its
    leading separator. Null or blank text produces no rows. No shuffle is required.
    """

    @arrow_udf("array<struct<start_offset: int, chunk: string>>")
    def split(texts: pa.Array) -> pa.Array:
        return pa.array(
            (list(splitter.split(text.as_py() or "")) for text in texts),
            _CHUNK_LIST_TYPE,
        )

    exploded_df = df.select(
        "*", posexplode(split(text_col)).alias("chunk_no", "_chunk")
    )
    return exploded_df.select("*", "_chunk.*").drop(text_col, "_chunk")
