"""DuckDB SQL equivalents of the queries in :mod:`housemill.plans.loading`.

A load may assign any unused surrogate keys to new rows, so the listing queries omit those keys.
"""

from housemill.plans.cleaning_sql import (
    CLEAN_LISTINGS,
    DETAIL_COLUMNS_SQL,
    LOCATION_COLUMNS_SQL,
    VARCHAR_255_COLUMNS_SQL,
    VALUE_COLUMNS_SQL,
)
from housemill.plans.reports_sql import FLAT_LISTINGS

_AD_COLUMNS_SQL = "title, link, images, description, area, owner, owner_link, nearby"
_PROPERTY_FEATURES = """long, lat, city, neighborhood, area, subcategory, facade,
    bedrooms, bathrooms, furnished, floor, building_age"""


def _format_columns(template: str, columns: str, separator: str = ", ") -> str:
    return separator.join(template.format(name.strip()) for name in columns.split(","))


def _null_safe_join_condition(columns: str) -> str:
    return _format_columns("stored.{0} IS NOT DISTINCT FROM c.{0}", columns, " AND ")


PROPERTY_FEATURES_FROM_SCRAPES = f"""
SELECT id, price, {_PROPERTY_FEATURES} FROM ({CLEAN_LISTINGS})
QUALIFY subcategory <> 'Lands for Sale' AND row_number() OVER (
    PARTITION BY id ORDER BY batch_date, timestamp, price, {_PROPERTY_FEATURES}) = 1
"""

EMPTY_WAREHOUSE_COLUMNS = """
SELECT table_name, ordinal_position::INT AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                      WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type,
       0::BIGINT AS row_count
FROM information_schema.columns
WHERE table_name IN
    ('fact_listing', 'dim_property', 'dim_property_details', 'dim_location', 'dim_date')
"""

_LOADABLE_LISTINGS = f"""
SELECT * FROM ({CLEAN_LISTINGS})
WHERE greatest({_format_columns("length({})", VARCHAR_255_COLUMNS_SQL)}) <= 255
  AND greatest({_format_columns("length({})", DETAIL_COLUMNS_SQL)}) <= 50
"""

NEW_LISTINGS = f"""
SELECT id, {VALUE_COLUMNS_SQL} FROM ({_LOADABLE_LISTINGS}) ANTI JOIN fact_listing USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_date, {VALUE_COLUMNS_SQL}) = 1
"""

LISTINGS_AFTER_LOAD = f"""
SELECT id, false AS is_new, {VALUE_COLUMNS_SQL} FROM ({FLAT_LISTINGS})
UNION ALL
SELECT id, true, {VALUE_COLUMNS_SQL} FROM ({NEW_LISTINGS})
"""


def _with_stored_keys(listings_sql: str) -> str:
    return f"""
    SELECT *,
        (SELECT min(property_id) FROM dim_property stored
         WHERE stored.details_id = c.details_id AND {_null_safe_join_condition(_AD_COLUMNS_SQL)}) AS property_id,
        (SELECT min(location_id) FROM dim_location stored WHERE {_null_safe_join_condition(LOCATION_COLUMNS_SQL)}) AS location_id,
        (SELECT min(date_id) FROM dim_date stored WHERE stored.timestamp = c.timestamp) AS date_id
    FROM (
        SELECT *, (SELECT min(details_id) FROM dim_property_details stored WHERE {_null_safe_join_condition(DETAIL_COLUMNS_SQL)})
                  AS details_id
        FROM ({listings_sql}) c
    ) c
    """


RESOLVED_KEYS = f"""
SELECT batch_date, id, timestamp, price, details_id, property_id, location_id, date_id
FROM ({_with_stored_keys(CLEAN_LISTINGS)})
"""

_CANDIDATE_ROWS = f"""
SELECT batch_date, unnest([
    {{table_name: 'dim_property_details', content: json_array({DETAIL_COLUMNS_SQL}), held: details_id}},
    {{table_name: 'dim_property', content: json_array({DETAIL_COLUMNS_SQL}, {_AD_COLUMNS_SQL}), held: property_id}},
    {{table_name: 'dim_location', content: json_array({LOCATION_COLUMNS_SQL}), held: location_id}},
    {{table_name: 'dim_date', content: json_array(timestamp), held: date_id}},
    {{table_name: 'fact_listing', content: json_array(id), held: stored_id}}
], recursive := true)
FROM ({_with_stored_keys(_LOADABLE_LISTINGS)})
LEFT JOIN (SELECT id, id AS stored_id FROM fact_listing) USING (id)
"""

_TABLE_SIZES = _format_columns(
    "SELECT '{0}' AS table_name, count(*) AS stored_rows FROM {0}",
    "fact_listing, dim_property, dim_property_details, dim_location, dim_date",
    " UNION ALL ",
)

DAILY_ADDITIONS = f"""
WITH offers AS (
    SELECT *, held IS NULL AND batch_date = min(batch_date) OVER (PARTITION BY table_name, content)
              AS is_insert
    FROM (SELECT DISTINCT * FROM ({_CANDIDATE_ROWS}))
), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT batch_date) FROM raw_listings)) AS batch_date
    FROM ({_TABLE_SIZES})
)
SELECT batch_date, table_name, count(content) AS offered, count(*) FILTER (is_insert) AS inserted,
       (stored_rows + sum(inserted) OVER (PARTITION BY table_name ORDER BY batch_date))::BIGINT
           AS rows_after
FROM grid LEFT JOIN offers USING (batch_date, table_name)
GROUP BY batch_date, table_name, stored_rows
"""

SIZES_DURING_RECOVERY = f"""
WITH grown AS (
    SELECT table_name, stored_rows,
           stored_rows + count(DISTINCT content) FILTER (held IS NULL) AS rows_after
    FROM ({_TABLE_SIZES}) LEFT JOIN ({_CANDIDATE_ROWS}) USING (table_name)
    GROUP BY table_name, stored_rows
)
SELECT table_name, stored_rows AS rows_before,
       if(table_name IN ('dim_property', 'fact_listing'), stored_rows, rows_after) AS rows_at_stop,
       rows_after, rows_after AS rows_after_replay,
       0::BIGINT AS repeated_keys, 0::BIGINT AS changed_rows
FROM grown
"""

DETAILS_DIMENSION = f"""
SELECT row_number() OVER (ORDER BY min(timestamp), {_format_columns("{} NULLS FIRST", DETAIL_COLUMNS_SQL)})
           AS details_id,
       {DETAIL_COLUMNS_SQL}, min(timestamp) AS first_seen
FROM raw_listings GROUP BY {DETAIL_COLUMNS_SQL}
"""

DATE_DIMENSION = f"""
SELECT row_number() OVER (ORDER BY timestamp) AS date_id, timestamp,
       {_format_columns("{0}(timestamp)::INT AS {0}", "year, month, day, hour, minute, second")}
FROM raw_listings GROUP BY timestamp
"""

NEW_LOCATIONS = f"""
WITH pins AS (
    SELECT coalesce(google_maps_locatoin_link, 'Unavailable Link') AS google_maps_locatoin_link,
           long, lat, city, neighborhood, min(timestamp) AS first_seen
    FROM raw_listings WHERE long IS NOT NULL AND lat IS NOT NULL GROUP BY 1, 2, 3, 4, 5
)
SELECT (SELECT coalesce(max(location_id), 0) FROM dim_location)
       + row_number() OVER (ORDER BY first_seen, {_format_columns("{} NULLS FIRST", LOCATION_COLUMNS_SQL)})
           AS location_id,
       {LOCATION_COLUMNS_SQL}
FROM pins c ANTI JOIN dim_location stored ON {_null_safe_join_condition(LOCATION_COLUMNS_SQL)}
"""
