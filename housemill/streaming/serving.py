"""Streaming jobs that serve pricing requests and chat questions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from housemill.functions.vectors import is_valid_vector
from housemill.pricing.model import PriceModel
from housemill.pricing.requests import score_requests
from housemill.retrieval.prompts import user_messages
from housemill.retrieval.search import NEIGHBOURS, CellSearch
from housemill.streaming.landing import Sink


def answer_requests(
    requests_df: DataFrame, sink: Sink, models: Mapping[str, PriceModel]
) -> None:
    """Score each request with its form's model and append one result, even if it is redelivered."""
    sink.append_once(
        requests_df, lambda batch_df: score_requests(batch_df, models), "request_id"
    )


def retrieve_for_questions(
    messages_df: DataFrame,
    sink: Sink,
    search_index: CellSearch,
    top_k: int = NEIGHBOURS,
) -> None:
    """Append each user message's nearest listings, or an empty array if its embedding is invalid.

    With a persisted ``search_index``, no fitting is needed on startup or restart.
    """

    def retrieve_listings(questions_df: DataFrame) -> DataFrame:
        neighbours_df = search_index.nearest(
            questions_df.filter(is_valid_vector()), "message_id", top_k
        )
        return questions_df.join(neighbours_df, "message_id", "left").selectExpr(
            "message_id", "conv_id", "coalesce(neighbours.id, array()) listing_ids"
        )

    sink.append(
        user_messages(messages_df).select("message_id", "conv_id", "embedding"),
        retrieve_listings,
    )
