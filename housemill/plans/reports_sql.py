"""DuckDB SQL equivalents of the queries in :mod:`housemill.plans.reports`."""

FLAT_LISTINGS = """
SELECT * FROM fact_listing
LEFT JOIN dim_location USING (location_id)
LEFT JOIN dim_date USING (date_id)
LEFT JOIN dim_property USING (property_id)
LEFT JOIN dim_property_details USING (details_id)
"""

SEGMENT = "if(subcategory = 'Lands for Sale', 'land', 'property')"

_PRICE_AGGREGATES = """
    count(*) AS listings,
    count(*) FILTER (price > 0) AS priced,
    avg(price) FILTER (price > 0) AS mean_price,
    median(price) FILTER (price > 0) AS median_price,
    sum(price) FILTER (price > 0 AND area > 0)
        / sum(area) FILTER (price > 0 AND area > 0) AS price_per_sqm
"""

MARKET_SUMMARY = f"""
SELECT CASE grouping(city, subcategory) WHEN 0 THEN 'subcategory' WHEN 1 THEN 'city' ELSE 'all' END
       AS level, city, subcategory, {_PRICE_AGGREGATES}
FROM ({FLAT_LISTINGS}) GROUP BY ROLLUP (city, subcategory)
"""

DASHBOARD_PANELS = f"""
WITH labelled AS (
    SELECT price, area, 'all' AS total, {SEGMENT} AS segment,
           city || ' / ' || neighborhood AS neighborhood, strftime(timestamp, '%Y-%m') AS month,
           if(price > 0, (floor(least(price, 250000) / 25000) * 25000)::INT, NULL)::TEXT
               AS price_from,
           city, subcategory, zoned_for, bedrooms, furnished, building_age, payment_method
    FROM ({FLAT_LISTINGS})
)
SELECT panel, category, {_PRICE_AGGREGATES}
FROM labelled UNPIVOT INCLUDE NULLS (category FOR panel IN (COLUMNS(* EXCLUDE (price, area))))
GROUP BY panel, category
"""

MONTHLY_PRICE_TREND = f"""
WITH months AS (
    SELECT {SEGMENT} AS segment, city, date_trunc('month', timestamp)::DATE AS month_start,
           count(*) AS listings, median(price / area) AS median_per_sqm
    FROM ({FLAT_LISTINGS})
    WHERE price > 0 AND area > 0
      AND timestamp IS NOT NULL AND city IS NOT NULL AND subcategory IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, m.median_per_sqm / p.median_per_sqm AS ratio_to_previous
FROM months m LEFT JOIN months p
  ON p.segment = m.segment AND p.city = m.city AND p.month_start + INTERVAL 1 MONTH = m.month_start
"""

PEER_POSITIONS = f"""
SELECT id, city, neighborhood, subcategory, price / area AS per_sqm,
       count(*) OVER alike AS peers, median(price / area) OVER alike AS peer_median,
       rank() OVER (alike ORDER BY price / area) - 1 AS cheaper_peers
FROM ({FLAT_LISTINGS})
WHERE price > 0 AND area > 0
  AND city IS NOT NULL AND neighborhood IS NOT NULL AND subcategory IS NOT NULL
WINDOW alike AS (PARTITION BY city, neighborhood, subcategory)
"""

TOP_SELLERS = f"""
SELECT city, row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, owner_link)::INT AS rank,
       owner_link, count(*) AS listings,
       count(*) / sum(count(*)) OVER (PARTITION BY city) AS share, sum(price) AS total_price
FROM ({FLAT_LISTINGS}) WHERE city IS NOT NULL AND owner_link IS NOT NULL
GROUP BY city, owner_link
QUALIFY rank <= 10
"""

# Exact price distributions for validating the approximate quantiles.
SORTED_PRICES = f"""
SELECT {SEGMENT} AS segment, city, list(price ORDER BY price) AS prices
FROM ({FLAT_LISTINGS}) WHERE price IS NOT NULL GROUP BY ALL
"""
