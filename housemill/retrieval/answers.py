"""Batch RAG over a chat log with a caller-supplied language model: rewrite, retrieve, generate."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit

from housemill.retrieval.index import SearchIndex
from housemill.retrieval.prompts import PromptTemplate, assemble_prompts, with_history
from housemill.retrieval.search import NEIGHBOURS
from housemill.runtime import checkpoint
from housemill.schemas import TEXT


@dataclass(frozen=True)
class ModelResponder:
    """A caller-supplied language model, run in batches on the executors.

    ``load_model`` runs once per Python worker and returns a function from an array of prompts
    to an array of completions.
    """

    load_model: Callable[[], Callable[[np.ndarray], np.ndarray]]
    batch_size: int = 16
    rewrite_request: str = (
        "Restate the user's last message as one self-contained search query."
    )

    def rewrite(self, conversation: Column) -> Column:
        """Rewrite a conversation's latest follow-up as a standalone search query."""
        return self.complete(concat(conversation, lit(f"\n{self.rewrite_request}")))

    def complete(self, prompt: Column) -> Column:
        """Generate the model's completion for a prompt."""
        completion_udf = predict_batch_udf(
            self.load_model, return_type=TEXT, batch_size=self.batch_size
        )
        return completion_udf(prompt)


def answer_messages(
    messages: DataFrame,
    index: SearchIndex,
    responder: ModelResponder,
    top_k: int = NEIGHBOURS,
    template: PromptTemplate = PromptTemplate(),
) -> DataFrame:
    """Return the ``search_query``, retrieved listing ids and ``answer`` for each user message.

    Only follow-ups are rewritten. The rewrites are checkpointed because model calls are
    expensive and may be non-deterministic.
    """
    turns_df = with_history(messages)
    first_turns_df = turns_df.filter("history_turns = 0").withColumn(
        "search_query", col("text")
    )
    follow_ups_df = turns_df.filter("history_turns > 0")
    rewritten_df = follow_ups_df.withColumn(
        "search_query", responder.rewrite(col("query"))
    )
    queries_df = checkpoint(first_turns_df.unionByName(rewritten_df).drop("query"))
    hits_df = index.search(queries_df, "message_id", "search_query", top_k)
    answer = responder.complete(col("prompt")).alias("answer")
    return assemble_prompts(queries_df, hits_df, template).select(
        "message_id", "conv_id", "turn", "search_query", "listing_ids", answer
    )
