"""Test the limit on how many parsed pages a worker holds in memory. The pages are synthetic."""

import pyarrow as pa

from housemill.operators.markup import Element
from housemill.operators.pages import _parse_pages
from housemill.schemas import TEXT


def test_large_batch_is_parsed_into_bounded_output_batches(spark, monkeypatch):
    pages_df = spark.range(1).selectExpr("id", "'' html")
    monkeypatch.setattr(type(pages_df), "mapInArrow", lambda df, func, schema: func)
    batch = pa.record_batch(
        {"id": range(2000), "html": [f"<p>{n}</p>" for n in range(2000)]}
    )
    output_batches = list(_parse_pages(pages_df, Element.text, TEXT)(iter([batch])))
    assert max(map(len, output_batches)) <= 256
    expected = [{"id": n, "found": str(n)} for n in range(2000)]
    assert pa.Table.from_batches(output_batches).to_pylist() == expected
