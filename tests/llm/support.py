"""Synthetic corpora and naive reference implementations for testing the operators."""

import random
import re
from collections import Counter
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "body",
    "row_key",
    "row",
    "rank",
    "node",
    "score",
    "kept",
    "spans",
    "count",
    "_salt",
)


def make_words(seed, count, vocabulary=5000):
    """Generate a list of synthetic words."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=count)
    return ["".join("bakofezuté"[int(digit)] for digit in f"{n:04d}") for n in word_ids]


def make_passage(seed, count, vocabulary=5000):
    return " ".join(make_words(seed, count, vocabulary))


def documents(spark, rows, partitions=3):
    """Build a DataFrame from (id, text) pairs, adding all ``CONFLICTING_COLUMNS``."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_columns = {
        name: lit(None if name == "rank" else name).cast("string")
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(table).withColumns(extra_columns).coalesce(partitions)


def make_edge_case_rows():
    """Return rows with nulls, blanks, a very long text, duplicates and one id with two texts."""
    duplicate_text = make_passage("odd", 120)
    return [
        (901, None),
        (902, ""),
        (903, " \n\t "),
        (904, make_passage("long", 60_000)),
        (905, duplicate_text),
        (905, duplicate_text),
        (906, make_passage("one", 90)),
        (906, make_passage("two", 90)),
        (None, duplicate_text),
        (None, make_passage("nameless", 90)),
        (None, None),
        (-5, "nul\x00 and emoji 🙂 İß"),
    ]


def collect_multiset(df, *names):
    """Collect the given columns as a multiset of row tuples."""
    columns = df.select(*names).toArrow().to_pydict().values()
    return Counter(tuple(map(_to_hashable, row)) for row in zip(*columns))


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


@cache
def stored(folder, table, *names):
    columns = pq.read_table(
        f"{folder}/{table}.parquet", columns=list(names)
    ).to_pydict()
    return list(zip(*columns.values()))


def positions_to_spans(positions):
    """Merge a set of positions into maximal half-open spans."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return tuple(zip(starts, ends))


def sliding_windows(sequence, length):
    return [sequence[i : i + length] for i in range(len(sequence) - length + 1)]


def covered_positions(starts, length):
    positions = set()
    for start, end in positions_to_spans(set(starts)):
        positions.update(range(start, end + length - 1))
    return positions


def reference_byte_dedup(rows, length):
    """Yield the id, byte count, removed spans and remaining bytes for each row."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(window) for text in texts for window in sliding_windows(text, length)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_starts = (
            i
            for i, window in enumerate(sliding_windows(text, length))
            if window_counts[hash(window)] > 1
        )
        removed_positions = covered_positions(duplicate_starts, length)
        deduped_bytes = bytes(
            byte for i, byte in enumerate(text) if i not in removed_positions
        )
        yield doc_id, len(text), positions_to_spans(removed_positions), deduped_bytes


def reference_word_dedup(rows, length):
    """Yield the id, word count, removed spans and remaining text for each row."""
    doc_tokens = [
        tuple(re.findall(r"[^\x20\x09-\x0d]+", text or "")) for _, text in rows
    ]
    ranks = [float("inf") if doc_id is None else doc_id for doc_id, _ in rows]
    min_ranks = {}
    for rank, words in sorted(zip(ranks, doc_tokens), reverse=True):
        min_ranks.update(dict.fromkeys(sliding_windows(words, length), rank))
    for (doc_id, _), rank, words in zip(rows, ranks, doc_tokens):
        duplicate_starts = (
            i
            for i, window in enumerate(sliding_windows(words, length))
            if min_ranks[window] < rank
        )
        removed_positions = covered_positions(duplicate_starts, length)
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), positions_to_spans(removed_positions), deduped_text


def reference_contamination(rows, items, length):
    """Yield the id, word count, hit positions and matched benchmark item ids for each row."""

    def tokenize(text):
        lowered = (text or "").encode().lower().decode()
        return tuple(re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered))

    item_ids_by_shingle = {}
    for item_id, text in items:
        words = tokenize(text)
        for shingle in sliding_windows(words, min(length, len(words))) if words else ():
            item_ids_by_shingle.setdefault(shingle, set()).add(item_id)
    shingle_sizes = set(map(len, item_ids_by_shingle))
    for doc_id, text in rows:
        words = tokenize(text)
        hits = set()
        matched_ids = set()
        for size in shingle_sizes:
            for i, shingle in enumerate(sliding_windows(words, size)):
                if shingle in item_ids_by_shingle:
                    hits.update(range(i, i + size))
                    matched_ids |= item_ids_by_shingle[shingle]
        yield doc_id, len(words), tuple(sorted(hits)), tuple(
            sorted(map(str, matched_ids - {None}))
        )


def reference_seed_spans(text):
    """Return the (kind, start, end) spans matched by the strict PII patterns."""

    def extract_digits(value):
        return [int(char) for char in value if char in "0123456789"]

    def passes_luhn(digits):
        weighted_digits = (
            digit * (1 + i % 2) for i, digit in enumerate(reversed(digits))
        )
        return sum(sum(divmod(number, 10)) for number in weighted_digits) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))
