"""Tests that reused workers release memory held by earlier tasks. The input text is synthetic."""

import gc
import weakref

import pyarrow as pa

from housemill.llm import near_dedup
from housemill.llm.memo import WordCache, worker_memo


def test_compute_signatures_frees_memory_from_earlier_tasks():
    batch = pa.record_batch({"doc_id": [1], "body": [b"one two three"]})
    gc.disable()
    try:
        cyclic_cache = WordCache()
        cyclic_cache.itself = cyclic_cache
        cache_refs = [weakref.ref(cyclic_cache), weakref.ref(worker_memo("scoring"))]
        del cyclic_cache
        (signatures,) = near_dedup._compute_signatures(
            near_dedup.SimilarityConfig(), iter([batch])
        )
        assert len(signatures) == 1 and [ref() for ref in cache_refs] == [None, None]
    finally:
        gc.enable()
