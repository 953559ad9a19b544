"""Clusters near-duplicate documents using ProbMinHash signatures, LSH banding and verification.

Texts whose signatures match in a band share a bucket. Two of them are linked if their exact
probability Jaccard similarity meets the threshold. A cluster (the ``class`` column) is a connected
component of those links.

Buckets are never expanded into all pairs, and their size is not capped. Every member is first
verified against the bucket's most central text, which resolves most buckets. For buckets that still
span several clusters, prefix filtering finds the remaining links exactly: a pair must share a rare
shingle and have enough weight from that shingle onward. The remaining candidates are compared with
successive batches of pivots until no two clusters can be linked. Each pair is verified at most
once, and pairs whose signatures put them far below the threshold are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    expr,
    inline,
    least,
    length,
    lit,
    nvl,
    struct,
    when,
    xxhash64,
)

from housemill.functions.identity import fingerprint
from housemill.llm.arrays import iter_blocks, to_list_column, append_columns
from housemill.llm.components import connected_components
from housemill.llm.corpus import select_bodies, select_kept_rows
from housemill.llm.memo import worker_memo
from housemill.llm.probminhash import (
    band_hashes,
    probability_jaccard,
    minhash_signatures,
    weighted_shingles,
)
from housemill.llm.workers import release_memory
from housemill.operators.joins import lookup_join, salted_lookup_join, union_by_name
from housemill.operators.ordering import top_per_key
from housemill.runtime import ScratchScope, spread, stage

# Floating-point tolerance, so that a pair exactly at the threshold is still linked.
_EPSILON = 1e-9

_INITIAL_PIVOTS = 8
_MAX_PIVOTS = 512
_SIGNATURE_SCHEMA = "doc_id bigint, row_key binary, node binary, buckets array<bigint>, sketch array<bigint>"
_LOW_BIT_MASK = 0x0101010101010101

# Target bytes of text per block. A fixed overhead per text bounds the number of pairs in a tile.
_BLOCK_BYTES = 1 << 20
_TEXT_OVERHEAD = 1 << 11


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: a similarity ``threshold`` over shingles of ``shingle_words`` words.

    With the default ``bands`` and ``band_slots``, a pair exactly at the threshold shares no bucket
    with a probability of about 3e-6, and a more similar pair far less often. The signature
    prefilter drops such a pair before verification with a probability of at most ``miss_rate``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 5
    miss_rate: float = 1e-6

    @property
    def slots(self) -> int:
        return self.bands * self.band_slots

    def fewest_agreeing_slots(self) -> int:
        """Return the ``miss_rate`` quantile of the matching slot count at the threshold."""
        n, p = self.slots, self.threshold
        probabilities = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(tail < self.miss_rate for tail in accumulate(probabilities))


def _compute_signatures(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Downstream joins fill the executor heap, so free worker memory held from earlier stages.
    worker_memo.cache_clear()
    release_memory()
    bands = similarity.bands
    for rows, texts in iter_blocks(batches, 1 << 19):
        signatures = minhash_signatures(
            weighted_shingles(texts, similarity.shingle_words), similarity.slots
        )
        buckets = to_list_column(
            band_hashes(signatures, bands).ravel(), [bands] * len(rows)
        )
        packed = np.pad(
            signatures.astype(np.uint8), [(0, 0), (0, -similarity.slots % 8)]
        ).view(np.int64)
        sketches = to_list_column(packed.ravel(), [packed.shape[1]] * len(rows))
        yield append_columns(rows, buckets=buckets, sketch=sketches)


def _verify_pairs(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each text in a tile with its ``partners`` and yield pairs that meet the threshold."""
    for batch in batches:
        links = []
        for tile in batch["tile"]:
            nodes, texts, partners = (
                field.to_pylist() for field in tile.values.flatten()
            )
            shingle_sets = dict(
                zip(nodes, weighted_shingles(texts, similarity.shingle_words))
            )
            pairs = (
                (node, other)
                for node, others in zip(nodes, partners)
                for other in others
            )
            cutoff = similarity.threshold - _EPSILON
            links += (
                (a, b)
                for a, b in pairs
                if probability_jaccard(shingle_sets[a], shingle_sets[b]) >= cutoff
            )
        if links:
            yield pa.record_batch(list(map(pa.array, zip(*links))), ["node", "pivot"])
    release_memory()


def _list_shingles(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_blocks(batches):
        shingles, weights = zip(*weighted_shingles(texts, width))
        fields = [np.concatenate(shingles).view(np.int64), np.concatenate(weights)]
        weighted = pa.StructArray.from_arrays(fields, ["bucket", "weight"])
        yield append_columns(
            rows, shingles=to_list_column(weighted, list(map(len, shingles)))
        )
    release_memory()


def _filter_mixed_buckets(entries: DataFrame, column: str) -> DataFrame:
    """Keep entries of buckets with several distinct ``column`` values, adding the bucket ``count``."""
    value_hash = xxhash64(column)
    bucket_stats = entries.groupBy("bucket").agg(
        F.count("*").alias("count"),
        (F.min(value_hash) != F.max(value_hash)).alias("mixed"),
    )
    shared_buckets = stage(bucket_stats.filter("count > 1"))
    mixed_buckets = shared_buckets.filter("mixed").drop("mixed")
    return salted_lookup_join(
        entries, mixed_buckets, ["bucket"], ["node"], "inner", sizes=shared_buckets
    )


def _assign_clusters(df: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        lookup_join(df, roots, ["node"])
        .withColumn("class", nvl("root", "node"))
        .drop("root")
    )


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join ``values`` to both sides of each pair, as ``of_node`` and ``of_pivot``."""
    joined = pairs
    for side, other in (("node", "pivot"), ("pivot", "node")):
        sizes = pairs.select(side, lit(1).alias("count"))
        joined = salted_lookup_join(
            joined, values.toDF(side, f"of_{side}"), [side], [other], "inner", sizes
        )
    return joined


def _filter_by_sketch(
    pairs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep pairs whose signatures match in enough slots, comparing one byte per slot."""
    # Set the lowest bit of every byte that differs between two 64-bit words.
    diff_bits = " | ".join(f"((a ^ b) >> {shift})" for shift in range(8))
    word_mismatches = f"zip_with(of_node, of_pivot, (a, b) -> bit_count(({diff_bits}) & {_LOW_BIT_MASK}L))"
    mismatches = f"aggregate({word_mismatches}, 0, (total, some) -> total + some)"
    max_mismatches = similarity.slots - similarity.fewest_agreeing_slots()
    return (
        _join_pair_values(pairs, sketches)
        .filter(f"{mismatches} <= {max_mismatches}")
        .select(pairs.columns)
    )


def _links(
    pairs: DataFrame,
    proposed: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the (``node``, ``pivot``) pairs whose full texts meet the similarity threshold.

    Texts with the same smallest partner across all ``proposed`` pairs are partitioned into blocks
    of bounded size, and the pairs between two blocks form a tile. Each text is shuffled and
    shingled once per tile instead of once per pair.
    """
    edges = proposed.selectExpr("stack(2, node, pivot, pivot, node) (node, other)")
    groups = edges.groupBy("node").agg(least("node", F.min("other")).alias("circle"))
    groups = stage(groups.join(texts.select("node", "size"), "node"))
    block_count = ceil(F.sum("size") / _BLOCK_BYTES).alias("blocks")
    sized_groups = salted_lookup_join(
        groups, groups.groupBy("circle").agg(block_count), ["circle"], ["node"]
    )
    # Large groups span consecutive blocks, while small groups share a block.
    total_blocks = groups.agg(block_count).first()[0] or 1
    block_expr = f"(pmod(xxhash64(circle), {total_blocks}) + pmod(xxhash64(node), blocks)) % {total_blocks}"
    node_blocks = sized_groups.selectExpr("node", block_expr)
    tile_members = stage(
        _join_pair_values(pairs, node_blocks)
        .selectExpr(
            "xxhash64(least(of_node, of_pivot), greatest(of_node, of_pivot)) number",
            "stack(2, node, pivot, pivot, null) (node, partner)",
        )
        .groupBy("number", "node")
        .agg(collect_list("partner").alias("partners"))
    )
    tile_texts = salted_lookup_join(
        tile_members, texts.select("node", "body"), ["node"], ["number"], "inner"
    )
    by_tile = tile_texts.repartition("number").groupBy("number")
    tiles = by_tile.agg(expr("collect_list((node, body, partners)) tile"))
    return stage(
        tiles.mapInArrow(
            partial(_verify_pairs, similarity), "node binary, pivot binary"
        )
    )


def _select_prefixes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return, as ``bucket``, each shingle that could be the rarest one shared with a linked text.

    If the shared shingles have total weight ``a`` in one text and ``b`` in the other, the
    similarity is at most ``1 / (1/a + 1/b - 1)``. The sum of the two slacks, ``1/a - 1`` and
    ``1/b - 1``, therefore cannot exceed :func:`_slack_limit`. From an entry's shingle onward, a
    text has ``rest`` shingles, and any ``n`` of them weigh at most ``excess + n * unit``. The
    entry's ``slack`` assumes that all of them are shared. Shingles that occur in only one cluster
    cannot add a link and are excluded.
    """
    shingled = texts.select("node", "class", "body").mapInArrow(
        partial(_list_shingles, similarity.shingle_words),
        "node binary, class binary, shingles array<struct<bucket: bigint, weight: double>>",
    )
    shared = _filter_mixed_buckets(
        stage(shingled).select("node", "class", inline("shingles")), "class"
    )
    suffix_window = (
        "over (partition by node order by count desc, bucket rows unbounded preceding)"
    )
    entries = shared.selectExpr(
        "bucket",
        "node",
        "class",
        f"count(*) {suffix_window} rest",
        f"min(weight) {suffix_window} unit",
        f"sum(weight) {suffix_window} total",
    ).selectExpr(
        "* except (total)", "total - rest * unit excess", "1 / total - 1 slack"
    )
    return entries.filter(col("slack") <= _slack_limit(similarity))


def _slack_limit(similarity: SimilarityConfig) -> float:
    return 1 / (similarity.threshold - 2 * _EPSILON) - 1


def _candidate_condition(other: str, similarity: SimilarityConfig) -> str:
    """Build a SQL predicate that two entries stay within the slack limit at maximum overlap."""
    max_overlap = f"least(rest, {other}.rest)"
    slacks = (
        f"greatest({prefix}slack, 1 / ({prefix}excess + {max_overlap} * {prefix}unit) - 1)"
        for prefix in ("", f"{other}.")
    )
    return f"{' + '.join(slacks)} <= {_slack_limit(similarity)}d"


def _best_case_entry(condition: str) -> Column:
    """Aggregate the entries matching ``condition`` into a struct of best-case bounds."""
    aggregates = {"slack": "min", "rest": "max", "unit": "max", "excess": "max"}
    fields = (
        f"{func}({name}) filter (where {condition}) {name}"
        for name, func in aggregates.items()
    )
    return expr(f"struct({', '.join(fields)})")


def _prune_entries(entries: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Keep entries that could link to another cluster in their bucket under best-case bounds.

    Each bucket has two sides: ``leads`` marks the cluster of the entry with the lowest slack, and
    the remaining entries form the other side. If that side spans several clusters, they are also
    checked against each other, since two of them can be linked even when the leading texts are too
    short or too long for both.
    """
    lead = F.min(struct("slack", "node", "class"))["class"].alias("lead")
    flagged = salted_lookup_join(
        entries, entries.groupBy("bucket").agg(lead), ["bucket"], ["node"]
    )
    flagged = stage(
        flagged.withColumn("leads", col("class") == col("lead")).drop("lead")
    )
    other_cluster = when(~col("leads"), xxhash64("class"))
    bounds = flagged.groupBy("bucket").agg(
        _best_case_entry("leads").alias("leader"),
        _best_case_entry("not leads").alias("other"),
        (F.min(other_cluster) != F.max(other_cluster)).alias("several"),
    )
    with_bounds = salted_lookup_join(flagged, bounds, ["bucket"], ["node"], "inner")
    may_link_leader = f"not leads and {_candidate_condition('leader', similarity)}"
    may_link_other = (
        f"(leads or several) and {_candidate_condition('other', similarity)}"
    )
    return stage(
        with_bounds.filter(f"({may_link_leader}) or ({may_link_other})").select(
            *flagged.columns
        )
    )


def _assign_pivots(
    entries: DataFrame, count: int, similarity: SimilarityConfig
) -> DataFrame:
    """Pick each side's ``count`` lowest-slack entries as pivots and add candidate ``partners``."""
    pivot = struct("node", "class", "slack", "rest", "unit", "excess")
    pivots = (
        top_per_key(entries, ["bucket", "leads"], ["slack", "node"], count)
        .groupBy("bucket")
        .agg(collect_list(pivot).alias("pivots"))
    )
    return salted_lookup_join(entries, pivots, ["bucket"], ["node"]).selectExpr(
        *entries.columns,
        f"filter(pivots, p -> p.class != class and {_candidate_condition('p', similarity)}).node partners",
        "array_contains(pivots.node, node) is_pivot",
    )


def _find_cluster_roots(
    members: DataFrame,
    texts: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Compute the connected components of all links between bucket ``members``."""
    seen_pairs = []

    def verify_new_pairs(proposed: DataFrame) -> DataFrame:
        """Return the links among pairs not proposed in an earlier round, in either direction."""
        pairs = proposed.selectExpr(
            "least(node, pivot) node", "greatest(node, pivot) pivot"
        )
        seen_pairs.append(
            stage(
                pairs.subtract(union_by_name(seen_pairs))
                if seen_pairs
                else pairs.distinct()
            )
        )
        candidates = stage(_filter_by_sketch(seen_pairs[-1], sketches, similarity))
        return _links(candidates, seen_pairs[-1], texts, similarity)

    # A text's centrality is the total size of the buckets it belongs to.
    centrality = members.groupBy("node").agg(F.sum("count").alias("centrality"))
    most_central = F.max(struct("centrality", "node"))["node"].alias("pivot")
    pivots = members.join(centrality, "node").groupBy("bucket").agg(most_central)
    pivot_pairs = salted_lookup_join(members, pivots, ["bucket"], ["node"]).filter(
        "node != pivot"
    )
    roots = connected_components(verify_new_pairs(pivot_pairs))

    clustered = stage(_assign_clusters(members.drop("count"), roots))
    unresolved = (
        _filter_mixed_buckets(clustered, "class").select("node", "class").distinct()
    )
    entries = stage(_select_prefixes(texts.join(unresolved, "node"), similarity))
    pivot_count = _INITIAL_PIVOTS
    while (entries := _prune_entries(entries, similarity)).count():
        with_partners = stage(_assign_pivots(entries, pivot_count, similarity))
        links = verify_new_pairs(
            with_partners.select("node", explode("partners").alias("pivot"))
        )
        entries = with_partners.filter("not is_pivot").select(*entries.columns)
        if links.count():
            roots = connected_components(roots.union(links))
            entries = stage(_assign_clusters(entries, roots))
        pivot_count = min(8 * pivot_count, _MAX_PIVOTS)
    return roots


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key``, ``class_id``, ``class_size`` and ``kept`` flag.

    ``class_id`` is the smallest document id in the cluster, and that document is the one kept.

    Null, empty and other texts without words form one cluster. Long texts are hashed and verified
    without truncation. Null ids rank last. Ties between different texts with the same id are broken
    deterministically, and duplicate rows get the same result. Other columns are ignored, and empty
    input produces empty output.
    """
    texts = select_bodies(docs).withColumn("node", fingerprint(["body"]))
    with ScratchScope(docs.sparkSession) as scope:
        signatures = stage(
            spread(texts).mapInArrow(
                partial(_compute_signatures, similarity), _SIGNATURE_SCHEMA
            )
        )
        nodes = signatures.select("node", "buckets").dropDuplicates(["node"])
        banded = nodes.select(explode("buckets").alias("bucket"), "node")
        members = stage(_filter_mixed_buckets(banded, "node"))
        distinct_texts = texts.select("node", "body").dropDuplicates(["node"])
        candidate_nodes = stage(members.select("node").distinct())
        sized_texts = distinct_texts.withColumn("size", length("body") + _TEXT_OVERHEAD)
        all_sketches = signatures.select("node", "sketch").dropDuplicates(["node"])
        candidates, sketches = (
            stage(df.join(candidate_nodes, "node"))
            for df in (sized_texts, all_sketches)
        )
        roots = _find_cluster_roots(members, candidates, sketches, similarity)

        with_roots = salted_lookup_join(
            signatures.drop("buckets", "sketch"), roots, ["node"], ["row_key"]
        )
        clustered = stage(
            with_roots.selectExpr("doc_id", "row_key", "nvl(root, node) class")
        )
        clusters = clustered.groupBy("class").agg(
            expr("min((isnull(doc_id), doc_id, row_key)) first"),
            F.count("*").alias("class_size"),
        )
        result = salted_lookup_join(
            clustered, clusters, ["class"], ["row_key"]
        ).selectExpr(
            "doc_id",
            "row_key",
            "first.doc_id class_id",
            "class_size",
            "row_key = first.row_key kept",
        )
        return scope.result(result)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per cluster from :func:`find_near_duplicates`."""
    return select_kept_rows(docs, find_near_duplicates(docs, similarity))
