import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from housemill.llm.packing import (
    PackingConfig,
    first_fit,
    pack_documents,
    build_sequences,
)
from housemill.llm.tokens import TextEncoder, read_tokenizer
from tests.llm.support import (
    documents,
    collect_multiset,
    make_edge_case_rows,
    make_passage,
)

FRAGMENTS = ["the", "'s", "<|endoftext|>", *"  \né\xa0\u20037.,🙂\0"]


def reference_first_fit(sizes, capacity):
    bin_loads = [0] * len(sizes)
    for size in sizes:
        bin_index = next(
            i for i, load in enumerate(bin_loads) if load + size <= capacity
        )
        yield bin_index, bin_loads[bin_index]
        bin_loads[bin_index] += size


@given(st.lists(st.integers(1, 16), max_size=70))
def test_tournament_tree_first_fit_matches_reference(sizes):
    assert first_fit(sizes, 16) == list(reference_first_fit(sizes, 16))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizer_ids(name):
    definition = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder = TextEncoder(definition)
    tokenizer = Tokenizer.from_str(definition)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
        )
    )
    def assert_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids.tolist() for ids in encoder.encode(list(map(str.encode, texts)))
        ] == expected

    assert_ids_match()


def test_packing_preserves_tokens_and_uses_first_fit_decreasing(spark):
    rows = [
        *make_edge_case_rows(),
        *((n, make_passage(n, n % 40)) for n in range(200)),
        *[(7, "again")] * 40,
    ]
    pieces = pack_documents(
        documents(spark, rows), PackingConfig(capacity=64, group_bytes=100_000)
    ).collect()

    tokenizer = Tokenizer.from_str(read_tokenizer())
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), 64):
            expected[doc_id, start, len(ids), ids[start : start + 64].tobytes()] += 1
    assert Counter((p.doc_id, p.start, p.doc_tokens, p.ids) for p in pieces) == expected

    groups = defaultdict(list)
    for piece in sorted(
        pieces, key=lambda piece: (-piece.length, piece.sequence_id, piece.offset)
    ):
        assert 4 * piece.length == len(piece.ids)
        groups[piece.sequence_id >> 32].append(piece)
    assert len(groups) > 2
    assert all(any(piece.doc_id == 7 for piece in group) for group in groups.values())
    for group in groups.values():
        placements = [(piece.sequence_id % 2**32, piece.offset) for piece in group]
        assert placements == list(
            reference_first_fit([piece.length for piece in group], 64)
        )


def test_row_duplicated_in_every_partition_is_spread_across_groups(spark):
    docs = spark.range(0, 24, 1, 24).selectExpr("7L doc_id", "repeat(' a', 500) text")
    pieces = pack_documents(docs, PackingConfig(group_bytes=2000)).collect()
    group_sizes = Counter(piece.sequence_id >> 32 for piece in pieces)
    assert group_sizes.total() == 24 and max(group_sizes.values()) <= 8


@pytest.mark.parametrize("copies", [0, 200])
def test_packing_is_independent_of_partitioning_even_with_hot_key(spark, copies):
    hot_key_rows = [(7, make_passage(n % 2, 30)) for n in range(copies)]
    docs = documents(
        spark, [(n, make_passage(n, n)) for n in range(100)] + hot_key_rows, 1
    )
    config = PackingConfig(capacity=64, group_bytes=5000)
    assert collect_multiset(pack_documents(docs, config), "*") == collect_multiset(
        pack_documents(docs.repartition(3), config), "*"
    )


@pytest.mark.parametrize(("words", "size"), [(2, 4), (3, 16), (6, 8), (14, 16)])
def test_sequence_is_padded_unless_length_is_power_of_two(spark, words, size):
    pieces = pack_documents(
        documents(spark, [(1, None), (2, " a" * words)]),
        PackingConfig(16, end_id=70_000),
    )
    (row,) = build_sequences(pieces, 16, pad_id=-1).collect()
    assert row.lengths == [words + 1, 1]
    assert row.input_ids == [257] * words + [70_000] * 2 + [-1] * (size - words - 2)


def test_empty_input_returns_no_rows(spark):
    assert not collect_multiset(
        build_sequences(pack_documents(documents(spark, []))), "*"
    )
