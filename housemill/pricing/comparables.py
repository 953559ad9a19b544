"""Find nearby comparable listings to support a price estimate."""

from __future__ import annotations

from pyspark.sql import DataFrame

from housemill.operators.joins import salted_lookup_join, union_by_name
from housemill.operators.spatial import spatial_knn_join
from housemill.pricing.requests import FEATURES_BY_FORM, validate_requests
from housemill.runtime import stage
from housemill.sources.warehouse import Tables

# For each form, the column on which a comparable listing must match the request.
_KINDS = {"land": "zoned_for", "property": "subcategory"}


def _select_with_kind(df: DataFrame, form: str, *columns: str) -> DataFrame:
    return df.selectExpr(*columns, "lat", "long", f"'{form} ' || {_KINDS[form]} kind")


def find_comparables(requests: DataFrame, tables: Tables, count: int = 5) -> DataFrame:
    """Return the ``count`` nearest comparable priced listings per valid request, ranked from 1.

    Land must match on zoning and other property on subcategory. Ties are broken by the lowest
    id. Requests and listings with invalid coordinates are excluded.
    """
    valid_requests = validate_requests(requests).filter("error is null")
    queries = union_by_name(
        _select_with_kind(valid_requests.filter(f"form = '{f}'"), f, "request_id")
        for f in _KINDS
    )
    priced_by_form = (
        (form, FEATURES_BY_FORM[form].rows(tables).filter("price > 0"))
        for form in _KINDS
    )
    candidates = stage(
        union_by_name(
            _select_with_kind(df, form, "id", "price", "area")
            for form, df in priced_by_form
        )
    )
    neighbours = spatial_knn_join(queries, "request_id", candidates, count)
    return salted_lookup_join(
        neighbours, candidates.select("id", "price", "area"), ["id"], ["request_id"]
    )
