"""Tests for separator-based chunking against a reference implementation. The texts are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from housemill.plans import retrieval, retrieval_sql
from housemill.retrieval.chunking import RecursiveTextSplitter, split_into_chunks
from tests.support import query_duckdb

TEXT_STRATEGY = st.text(st.sampled_from("aaabb🏡  \n\n\t"), max_size=120)


def reference_chunks(text, size, overlap, start=0, separators=("\n\n", "\n", " ")):
    """Yield each chunk as a list of (offset, piece) pairs, built one piece at a time."""
    sep_index = next(
        (i for i, separator in enumerate(separators) if separator in text), None
    )
    first, *rest = (
        text.split(separators[sep_index]) if sep_index is not None else ["", *text]
    )
    pieces = [
        first,
        *(("" if sep_index is None else separators[sep_index]) + part for part in rest),
    ]
    chunk = []
    for piece in filter(None, pieces):
        if len(piece) >= size and sep_index is not None:
            yield chunk
            yield from reference_chunks(
                piece, size, overlap, start, separators[sep_index + 1 :]
            )
            chunk = []
        else:
            if sum(len(part) for _, part in chunk) + len(piece) > size:
                yield chunk
                while sum(len(part) for _, part in chunk) > min(
                    overlap, size - len(piece)
                ):
                    chunk = chunk[1:]
            chunk = [*chunk, (start, piece)]
        start += len(piece)
    yield chunk


def reference_split(text, size, overlap):
    for chunk in reference_chunks(text, size, overlap):
        chunk_text = "".join(piece for _, piece in chunk)
        if chunk_text.strip():
            yield chunk[0][0] + chunk_text.index(chunk_text.strip()), chunk_text.strip()


@settings(deadline=None, max_examples=500)
@given(TEXT_STRATEGY, st.integers(1, 25), st.integers(0, 24))
def test_chunks_match_reference_cover_text_and_keep_words_intact(text, size, overlap):
    chunks = list(RecursiveTextSplitter(size, overlap % size).split(text))
    assert chunks == list(reference_split(text, size, overlap % size))
    spans = [range(start, start + len(chunk)) for start, chunk in chunks]
    assert all(
        text[start:].startswith(chunk) and len(chunk) <= size for start, chunk in chunks
    )
    assert set().union(*spans) >= {
        i for i, char in enumerate(text) if not char.isspace()
    }
    for word in re.finditer(r"(?<![^ \n])\S+(?![^ \n])", text):
        overlapping = [
            span
            for span in spans
            if span.start < word.end() and word.start() < span.stop
        ]
        if len(word[0]) + 2 <= size:
            assert all(
                word.start() in span and word.end() - 1 in span for span in overlapping
            )


def test_chunks_match_hand_computed_example(spark):
    texts = [
        (1, "one two three four\n\nfive\nsix sevenseveneight"),
        (2, None),
        (3, " \n"),
    ]
    df = spark.createDataFrame(texts, "id int, text string")
    assert sorted(
        split_into_chunks(df, "text", RecursiveTextSplitter(11, 4)).collect()
    ) == [
        (1, 0, 0, "one two"),
        (1, 1, 4, "two three"),
        (1, 2, 14, "four"),
        (1, 3, 20, "five"),
        (1, 4, 25, "six"),
        (1, 5, 29, "sevenseven"),
        (1, 6, 35, "eveneight"),
    ]
    with pytest.raises(ValueError):
        RecursiveTextSplitter(7, 7)


@pytest.mark.parametrize(("size", "overlap"), [(4000, 200), (300, 70)])
def test_every_labelled_document_is_chunked(spark, rough_dir, size, overlap):
    documents = query_duckdb(rough_dir, retrieval_sql.LABELLED_DOCUMENTS)
    actual = retrieval.chunk_documents_at_separators(spark, rough_dir, size, overlap)
    assert sorted(actual.collect()) == sorted(
        (row["id"], chunk_index, *chunk)
        for row in documents
        for chunk_index, chunk in enumerate(reference_split(row["text"], size, overlap))
    )
