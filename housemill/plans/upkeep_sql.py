"""DuckDB SQL equivalents of the queries in :mod:`housemill.plans.upkeep`."""

from housemill.plans.cleaning_sql import (
    DETAIL_COLUMNS_SQL,
    LOCATION_COLUMNS_SQL,
    PRICE_OBSERVATIONS,
)
from housemill.plans.reports_sql import FLAT_LISTINGS

_PRIMARY_KEYS = {
    "fact_listing": "id",
    "dim_property": "property_id",
    "dim_property_details": "details_id",
    "dim_location": "location_id",
    "dim_date": "date_id",
}
_FOREIGN_KEYS = (
    ("fact_listing", "property_id", "dim_property"),
    ("fact_listing", "location_id", "dim_location"),
    ("fact_listing", "date_id", "dim_date"),
    ("dim_property", "details_id", "dim_property_details"),
)
_LENGTH_LIMITS = (
    ("dim_property_details", DETAIL_COLUMNS_SQL, 50),
    ("dim_property", "title, link, owner, owner_link", 255),
    ("dim_location", "google_maps_locatoin_link, city, neighborhood", 255),
)


def _violation_count_sql(
    table: str, column: str, rule: str, violation_clause: str
) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
           count(*) AS violations
    FROM (SELECT {column} FROM {table} {violation_clause})
    """


CONSTRAINT_VIOLATIONS = "UNION ALL".join(
    [
        *(
            _violation_count_sql(t, k, "null_key", f"WHERE {k} IS NULL")
            for t, k in _PRIMARY_KEYS.items()
        ),
        *(
            _violation_count_sql(
                t, k, "repeated_key", f"GROUP BY {k} HAVING count({k}) > 1"
            )
            for t, k in _PRIMARY_KEYS.items()
        ),
        *(
            _violation_count_sql(t, k, "null_reference", f"WHERE {k} IS NULL")
            for t, k, _ in _FOREIGN_KEYS
        ),
        *(
            _violation_count_sql(
                t,
                k,
                "dangling",
                f"ANTI JOIN {parent} USING ({k}) WHERE {k} IS NOT NULL",
            )
            for t, k, parent in _FOREIGN_KEYS
        ),
        *(
            _violation_count_sql(
                table, column.strip(), "too_long", f"WHERE length({column}) > {limit}"
            )
            for table, columns, limit in _LENGTH_LIMITS
            for column in columns.split(",")
        ),
    ]
)

KEY_MERGE_MAPPING = f"""
WITH details AS (
    SELECT details_id AS old_key, min(details_id) OVER (PARTITION BY {DETAIL_COLUMNS_SQL}) AS new_key
    FROM dim_property_details
), moves AS (
    SELECT 'dim_property_details' AS table_name, * FROM details
    UNION ALL
    SELECT 'dim_location', location_id, min(location_id) OVER (PARTITION BY {LOCATION_COLUMNS_SQL})
    FROM dim_location
    UNION ALL
    SELECT 'dim_date', date_id,
           min(date_id) OVER (PARTITION BY timestamp, year, month, day, hour, minute, second)
    FROM dim_date
    UNION ALL
    SELECT 'dim_property', property_id, min(property_id) OVER (
        PARTITION BY coalesce(new_key, details_id),
                     title, link, images, description, area, owner, owner_link, nearby)
    FROM dim_property LEFT JOIN details ON details_id = old_key
)
SELECT *, CASE table_name
    WHEN 'dim_property_details' THEN (SELECT count(*) FROM dim_property WHERE details_id = old_key)
    WHEN 'dim_location' THEN (SELECT count(*) FROM fact_listing WHERE location_id = old_key)
    WHEN 'dim_date' THEN (SELECT count(*) FROM fact_listing WHERE date_id = old_key)
    ELSE (SELECT count(*) FROM fact_listing WHERE property_id = old_key) END AS repointed
FROM moves WHERE old_key <> new_key
"""

UNUSED_KEYS = """
SELECT 'dim_property' AS table_name, property_id AS unused_key
FROM dim_property ANTI JOIN fact_listing USING (property_id)
UNION ALL
SELECT 'dim_location', location_id FROM dim_location ANTI JOIN fact_listing USING (location_id)
UNION ALL
SELECT 'dim_date', date_id FROM dim_date ANTI JOIN fact_listing USING (date_id)
UNION ALL
SELECT 'dim_property_details', details_id FROM dim_property_details
ANTI JOIN (FROM dim_property SEMI JOIN fact_listing USING (property_id)) USING (details_id)
"""

PUBLISHED_LISTINGS = """
SELECT id, p.property_id, l.location_id, d.date_id, price,
       timestamp, city, title, description, area, subcategory
FROM fact_listing f
LEFT JOIN dim_location l ON l.location_id = f.location_id
LEFT JOIN dim_date d ON d.date_id = f.date_id
LEFT JOIN dim_property p ON p.property_id = f.property_id
LEFT JOIN dim_property_details USING (details_id)
"""

MERGED_PRICES = f"""
WITH newest AS (
    SELECT id, arg_max(price, timestamp) AS price, max(timestamp) AS timestamp
    FROM ({PRICE_OBSERVATIONS}) GROUP BY id
), judged AS (
    SELECT id, s, n, CASE
        WHEN s.id IS NULL THEN 'inserted'
        WHEN n.id IS NULL OR n.timestamp <= s.timestamp THEN 'unchanged'
        WHEN n.price = s.price THEN 'confirmed'
        ELSE 'updated' END AS action
    FROM (SELECT id, price, timestamp FROM ({FLAT_LISTINGS})) s FULL JOIN newest n USING (id)
)
SELECT id, if(action = 'unchanged', s.price, n.price) AS price,
       if(action = 'unchanged', s.timestamp, n.timestamp) AS as_of, s.price AS old_price, action
FROM judged
"""
