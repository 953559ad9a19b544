"""Repair conversations into an optional system turn and alternating user and assistant turns.

Roles are identified by their first letter, and a repaired conversation matches ``(s?(ua)+)?``. Rows
are kept (K), relabelled with the other role (R) or deleted (D), and empty turns are inserted (I),
at minimum total cost. The *audit* string lists these edits in order. Ties are broken by choosing
the audit that sorts first in ASCII order.

Spark orders the rows and detects their faults. Each conversation is then searched in chunks of
bounded length, for every possible start and end state, and the same search merges the chunk
results. This distributes a very long conversation across many tasks, none of which holds more of
it than its audit string.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    right,
    rtrim,
    when,
)

from housemill.functions.aggregates import collect_list_by
from housemill.functions.identity import fingerprint
from housemill.llm.edit_search import (
    BLANK,
    DUPLICATE,
    FAULTS,
    TRUNCATED,
    EditCosts,
    Move,
    best_moves,
    closing_moves,
    row_moves,
)
from housemill.operators.joins import lookup_join, salted_lookup_join
from housemill.operators.ordering import number_rows
from housemill.runtime import ScratchScope, map_in_parallel, stage

CHUNK_SIZE = 256

_MOVES_TYPE = "array<struct<before: int, after: int, cost: bigint, audit: string>>"
_MOVE_FIELDS = zip(Move._fields, (pa.int32(), pa.int32(), pa.int64(), pa.string()))
_MOVES_ARROW_TYPE = pa.list_(pa.struct(_MOVE_FIELDS))

_WHITESPACE = " \t\n\v\f\r"

# Short conversations have few distinct role and fault patterns, so each task caches recent searches.
_SEARCH_CACHE_SIZE = 1 << 13


@dataclass(frozen=True)
class RepairResult:
    """The diagnostics and repaired turns returned by :func:`repair_conversations`.

    ``report`` has one row per ``conv_id``, with counts of missing turn numbers (``gaps``), of
    ``blank``, ``duplicate`` and ``truncated`` rows and of ``illegal`` role transitions, plus the
    repair's ``cost`` and ``audit``. ``turns`` holds the repaired rows: ``conv_id``, ``turn``
    renumbered from 0, ``role``, ``text``, and the ``edit`` that produced the row.
    """

    report: DataFrame
    turns: DataFrame


def _add_content_hash(turns: DataFrame) -> DataFrame:
    filled = turns.selectExpr(
        "conv_id", "turn", "nvl(role, '') role", "nvl(text, '') text"
    )
    return filled.withColumn("content", fingerprint(["conv_id", "role", "text"]))


def _diagnose_turns(hashed_turns: DataFrame) -> DataFrame:
    """Compute each turn's position (``place``) and ``fault``, and flag gaps and illegal transitions."""
    last_char = right(rtrim("text", lit(_WHITESPACE)), lit(1))
    annotated = hashed_turns.withColumns(
        {"ending": last_char, "copy": monotonically_increasing_id()}
    )
    sort_cols = ["conv_id", "turn", "role", "text", "copy"]
    rows = number_rows(annotated, "number", sort_cols, without=["text", "copy"])

    first_occurrence = F.min("number").alias("earliest")
    duplicates = (
        rows.groupBy("content")
        .agg(first_occurrence, count("*").alias("count"))
        .filter("count > 1")
    )
    conv_stats = rows.groupBy("conv_id").agg(
        expr("min(number) first"), expr("count(*) count")
    )
    duplicates, conv_stats = map_in_parallel(
        hashed_turns.sparkSession, stage, [duplicates, conv_stats]
    )
    previous_rows = rows.selectExpr(
        "number + 1 number", "turn last_turn", "left(role, 1) last_initial"
    )
    rows = rows.join(previous_rows, "number", "left")
    rows = salted_lookup_join(
        rows, duplicates.drop("count"), ["content"], ["number"], sizes=duplicates
    )
    rows = salted_lookup_join(
        rows, conv_stats, ["conv_id"], ["number"], sizes=conv_stats
    )
    fault = (
        when(col("ending") == "", BLANK)
        .when(col("earliest") < col("number"), DUPLICATE)
        .when(~col("ending").isin(*".!?"), TRUNCATED)
    )
    return rows.withColumn("fault", fault).selectExpr(
        "conv_id",
        "content",
        "fault",
        "left(role, 1) initial",
        "number - first place",
        "place = count - 1 closes",
        "if(place > 0, greatest(bigint(turn) - last_turn - 1, 0), 0) gaps",
        "place > 0 and last_initial || initial not in ('su', 'ua', 'au') illegal",
    )


def _search_rows(costs: EditCosts) -> Column:
    """Find the minimum-cost moves for a chunk of rows, each encoded as its role initial and fault."""

    @arrow_udf(_MOVES_TYPE)
    def search(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        @cache
        def get_row_moves(encoded_row: str) -> list[Move]:
            return row_moves(encoded_row[0], encoded_row[1:], costs)

        @lru_cache(_SEARCH_CACHE_SIZE)
        def search_chunk(
            encoded_rows: str, is_first: bool, is_last: bool
        ) -> list[Move]:
            steps = [get_row_moves(row) for row in encoded_rows.split(",")]
            return best_moves(
                [*steps, closing_moves(costs)] if is_last else steps, is_first
            )

        for columns in batches:
            yield pa.array(
                map(search_chunk, *(column.to_pylist() for column in columns)),
                _MOVES_ARROW_TYPE,
            )

    return search(array_join("steps", ","), col("place") == 0, "closes")


def _search_chunks() -> Column:
    """Merge the results of consecutive chunks into minimum-cost moves across all of them."""

    @arrow_udf(_MOVES_TYPE)
    def search(steps: pa.Array, is_first: pa.Array) -> pa.Array:
        decoded_steps = (
            [[Move(**move) for move in step] for step in group.as_py()]
            for group in steps
        )
        return pa.array(
            map(best_moves, decoded_steps, is_first.to_pylist()), _MOVES_ARROW_TYPE
        )

    return search("steps", col("place") == 0)


def _compute_audits(
    diagnosed_turns: DataFrame, costs: EditCosts, stretch: int
) -> DataFrame:
    """Tree-reduce each conversation to its ``cost`` and ``audit``, ``stretch`` steps at a time."""

    def reduce_steps(steps: DataFrame, search_expr: Column) -> DataFrame:
        chunks = steps.groupBy("conv_id", expr(f"place div {stretch} stretch")).agg(
            collect_list_by("step", "place").alias("steps"),
            F.max("closes").alias("closes"),
        )
        reindexed = chunks.withColumnRenamed("stretch", "place")
        return stage(
            reindexed.select("conv_id", "place", "closes", search_expr.alias("step"))
        )

    encoded_row_sql = "if(initial in ('s', 'u', 'a'), initial, '?') || nvl(fault, '')"
    steps = reduce_steps(
        diagnosed_turns.withColumn("step", expr(encoded_row_sql)), _search_rows(costs)
    )
    is_complete = expr("place = 0 and closes")
    completed = steps.filter(is_complete)
    while (pending := steps.filter(~is_complete)).count():
        steps = reduce_steps(pending, _search_chunks())
        completed = completed.union(steps.filter(is_complete))
    return completed.selectExpr("conv_id", "step[0].cost cost", "step[0].audit audit")


def _explode_edits(report: DataFrame) -> DataFrame:
    """Return each non-delete ``edit`` with its new ``turn``, ``speaker`` and source row ``place``.

    Audit strings are exploded into chunks first and characters second, so the running sum over a
    conversation only has to process chunk sizes.
    """
    running_window = (
        "over (partition by conv_id order by piece rows unbounded preceding)"
    )

    def build_offset_sql(excluded_edit: str) -> str:
        size_sql = f"length(replace(letters, '{excluded_edit}'))"
        return f"sum({size_sql}) {running_window} - {size_sql}"

    chunks = report.selectExpr(
        "conv_id",
        "length(replace(audit, 'D')) turns",
        f"posexplode(regexp_extract_all(audit, '.{{1,{CHUNK_SIZE}}}', 0)) as (piece, letters)",
    ).selectExpr(
        "*",
        f"{build_offset_sql('I')} first_place",
        f"{build_offset_sql('D')} first_turn",
    )
    edits = chunks.selectExpr("*", "posexplode(split(letters, '')) as (at, edit)")
    return edits.filter("edit != 'D'").selectExpr(
        "conv_id",
        "edit",
        "first_place + length(replace(left(letters, at), 'I')) place",
        "first_turn + length(replace(left(letters, at), 'D')) turn",
        "if((turns - turn) % 2 = 0, 'user', 'assistant') speaker",
    )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), stretch: int = CHUNK_SIZE
) -> RepairResult:
    """Repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each row gets the first fault that applies: *blank* if its text is empty or only whitespace,
    *duplicate* if an earlier row in the conversation has the same role and text, or *truncated* if
    it does not end in ``.``, ``!`` or ``?``. Blank and duplicate rows are always deleted.

    Rows are ordered by turn (nulls first), then by role and text. A null role or text is treated as
    empty, and rows with a null ``conv_id`` form one conversation. Repeated rows count as duplicates.
    Texts and conversations of any length are processed in full. ``stretch`` is the chunk size (the
    maximum number of steps per search) and does not affect the result. Other columns are ignored,
    and empty input produces empty output.
    """
    if stretch < 2:
        raise ValueError("A stretch must hold at least two steps.")
    hashed_turns = _add_content_hash(turns)
    with ScratchScope(turns.sparkSession) as scope:
        diagnosed_turns = stage(_diagnose_turns(hashed_turns))
        fault_counts = diagnosed_turns.groupBy("conv_id").agg(
            F.sum("gaps").alias("gaps"),
            *(count_if(col("fault") == fault).alias(fault) for fault in FAULTS),
            count_if("illegal").alias("illegal"),
        )
        report = scope.result(
            lookup_join(
                fault_counts,
                _compute_audits(diagnosed_turns, costs, stretch),
                ["conv_id"],
            )
        )
        positions = diagnosed_turns.select("conv_id", "place", "content")
        edits = scope.result(
            lookup_join(_explode_edits(report), positions, ["conv_id", "place"])
        )

    texts = hashed_turns.select("content", "role", "text").dropDuplicates(["content"])
    retained = edits.filter("edit != 'I'").join(texts, "content")
    retained = retained.selectExpr(
        "conv_id", "turn", "if(edit = 'K', role, speaker)", "text", "edit"
    )
    inserted = edits.filter("edit = 'I'").selectExpr(
        "conv_id", "turn", "speaker", "''", "edit"
    )
    return RepairResult(
        report, retained.union(inserted).toDF("conv_id", "turn", "role", "text", "edit")
    )
