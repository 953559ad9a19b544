"""DuckDB SQL equivalents of the :mod:`housemill.plans.scraping` queries that parse no HTML."""

SEARCH_PAGE_PLAN = """
WITH searches AS (
    SELECT DISTINCT crawl_date, regexp_replace(url, '&page=[0-9]+$', '') AS search
    FROM search_pages
), planned AS (
    SELECT crawl_date, search, unnest(range(1, 36))::INT AS page FROM searches
), addressed AS (
    SELECT *, search || '&page=' || page AS url FROM planned
)
SELECT crawl_date, search, page, url, count(fetch_id) AS attempts,
       count(*) FILTER (status = 200 AND html IS NOT NULL) > 0 AS done
FROM addressed LEFT JOIN search_pages USING (crawl_date, url)
GROUP BY ALL
"""

_STAGED_TEXTS = (
    "city",
    "neighborhood",
    "subcategory",
    "land_area",
    "surface_area",
    "zoned_for",
    "facade",
    "property_mortgaged",
    "payment_method",
    "nearby",
    "bedrooms",
    "bathrooms",
    "furnished",
    "floor",
    "building_age",
    "number_of_floors",
)


def _empty_as_null(*columns: str) -> str:
    return ", ".join(f"nullif({name}, '') AS {name}" for name in columns)


STAGED_LISTINGS = f"""
SELECT id, {_empty_as_null("link", "title", "images", "description", "owner", "reviews")},
       {_empty_as_null("google_maps_locatoin_link")}, long, lat,
       {_empty_as_null("owner_link", "price")}, timestamp,
       {_empty_as_null(*_STAGED_TEXTS)}, batch_date
FROM raw_listings
"""
