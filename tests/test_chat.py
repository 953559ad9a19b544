"""Tests for the chatbot's data pipeline. The chat turns and texts in this file are synthetic."""

import numpy as np
import pytest

from housemill.plans import retrieval, retrieval_sql
from housemill.plans.reports_sql import FLAT_LISTINGS
from housemill.schemas import CHAT_MESSAGES
from tests.support import make_data_folder, make_df, query_duckdb

TEXTS = [
    "villa with pool",
    "شقة قرب الحديقة",
    "farm near the river",
    "河边的房子",
    "",
    "villa with pool",
]


def texts_by_id(folder, sql):
    return {row["id"]: row["text"] for row in query_duckdb(folder, sql)}


def make_conversation_df(spark, *texts):
    rows = [
        {"message_id": i, "conv_id": 1, "turn": i - 70, "role": role, "text": text}
        for i, (role, text) in enumerate(zip(["user", "assistant"] * len(texts), texts))
    ]
    return make_df(spark, CHAT_MESSAGES, rows)


def test_document_ranks_first_when_used_as_query(spark, data_dir, tmp_path):
    texts = texts_by_id(data_dir, retrieval_sql.PLAIN_DOCUMENTS)
    questions = [
        {"message_id": key, "role": "user", "text": text} for key, text in texts.items()
    ]
    hits = retrieval.retrieve_documents(
        spark, make_data_folder(tmp_path, data_dir, chat_messages=questions)
    )
    top_hits = hits.filter("rank = 1").collect()
    assert {row.message_id: row.text for row in top_hits} == texts
    assert {row.squared_distance for row in top_hits} == {0}


def test_builds_prompts_without_listings(spark, tmp_path):
    question = {
        "message_id": 1,
        "role": "user",
        "text": "Any? ",
        "embedding": [0.5] * 64,
    }
    folder = make_data_folder(tmp_path, chat_messages=[question])
    for query in (retrieval.build_prompts, retrieval.questions_to_prompts):
        assert query(spark, folder).collect() == [
            (1, [], "Answer This Question: Any? Only depending on this text ")
        ]
