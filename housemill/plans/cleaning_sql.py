"""DuckDB SQL equivalents of the queries in :mod:`housemill.plans.cleaning`."""

DETAIL_COLUMNS_SQL = """zoned_for, facade, property_mortgaged, payment_method, subcategory,
    bedrooms, bathrooms, furnished, floor, building_age, number_of_floors"""
LOCATION_COLUMNS_SQL = "google_maps_locatoin_link, long, lat, city, neighborhood"
VALUE_COLUMNS_SQL = f"""timestamp, price, area, title, link, images, description, owner, owner_link, nearby,
    {LOCATION_COLUMNS_SQL}, {DETAIL_COLUMNS_SQL}"""
VARCHAR_255_COLUMNS_SQL = (
    "title, link, owner, owner_link, google_maps_locatoin_link, city, neighborhood"
)


def _extract_digits(expr: str) -> str:
    return f"regexp_replace(translate({expr}, '٠١٢٣٤٥٦٧٨٩', '0123456789'), '[^0-9]', '', 'g')"


_PRICE = f"coalesce(try_cast({_extract_digits('price')} AS DOUBLE), 0)"
_AREA = f"try_cast({_extract_digits('coalesce(land_area, surface_area)')} AS INT)"


def _building_attributes(building_zoning: str) -> str:
    default_expr = f"if(coalesce(zoned_for, 'Not a land') = '{building_zoning}', 'Unknown', 'Not a Building')"
    columns = ("bedrooms", "bathrooms", "furnished", "floor", "building_age")
    floors_expr = f"coalesce(nullif(coalesce(number_of_floors, {default_expr}), 'Unknown'), '1 Floor')"
    fill_exprs = ", ".join(
        f"coalesce({name}, {default_expr}) AS {name}" for name in columns
    )
    return f"coalesce(zoned_for, 'Not a land') AS zoned_for, {fill_exprs}, {floors_expr} AS number_of_floors"


_VALIDATED_SCRAPES = f"""
WITH scrapes AS (
    SELECT * EXCLUDE (real_estate_type, country, reference_id, category, property_status,
                      lister_type, main_amenities, additional_amenities),
           count(*) AS copies
    FROM raw_listings WHERE id IS NOT NULL AND owner IS NOT NULL GROUP BY ALL
), means AS (
    SELECT batch_date, city, neighborhood, avg(long) AS mean_long, avg(lat) AS mean_lat
    FROM scrapes GROUP BY ALL
), parsed AS (
    SELECT scrapes.* REPLACE (coalesce(long, mean_long) AS long, coalesce(lat, mean_lat) AS lat),
           {_PRICE} AS amount, {_AREA} AS area
    FROM scrapes LEFT JOIN means USING (batch_date, city, neighborhood)
)
SELECT *, CASE
    WHEN long IS NULL OR lat IS NULL THEN 'no_coordinates'
    WHEN area IS NULL THEN 'no_area'
    WHEN amount < if(subcategory = 'Lands for Sale', 5000, 10000) THEN 'price_too_low'
    WHEN amount > if(subcategory = 'Lands for Sale', 1000000, 175000) THEN 'price_too_high'
    END AS reason
FROM parsed
"""

CLEAN_LISTINGS = f"""
SELECT batch_date, id, {VALUE_COLUMNS_SQL}, reviews FROM (
    SELECT * REPLACE (
        amount AS price,
        coalesce(images, 'No Images') AS images,
        coalesce(google_maps_locatoin_link, 'Unavailable Link') AS google_maps_locatoin_link,
        coalesce(facade, 'Unknown') AS facade,
        coalesce(property_mortgaged, 'Unknown') AS property_mortgaged,
        coalesce(payment_method, 'Unknown') AS payment_method,
        coalesce(nearby, 'Unknown') AS nearby,
        {_building_attributes("Not a Land")})
    FROM ({_VALIDATED_SCRAPES}) WHERE reason IS NULL
)
"""

REJECTED_LISTINGS = f"""
WITH judged AS ({_VALIDATED_SCRAPES})
SELECT batch_date, id, link, timestamp, price, if(id IS NULL, 'no_id', 'no_owner') AS reason
FROM raw_listings WHERE id IS NULL OR owner IS NULL
UNION ALL
SELECT batch_date, id, link, timestamp, price, unnest(repeat(['repeat'], copies - 1)) FROM judged
UNION ALL
SELECT batch_date, id, link, timestamp, price, reason FROM judged WHERE reason IS NOT NULL
"""

PARSED_AMOUNTS = f"""
SELECT link, timestamp, price AS price_text, coalesce(land_area, surface_area) AS area_text,
       {_PRICE} AS price, {_AREA} AS area
FROM raw_listings
"""

IMPUTED_COORDINATES = """
SELECT link, timestamp, city, neighborhood,
       coalesce(r.long, m.long) AS long, coalesce(r.lat, m.lat) AS lat,
       (r.long IS NULL AND m.long IS NOT NULL) OR (r.lat IS NULL AND m.lat IS NOT NULL) AS imputed
FROM raw_listings r
LEFT JOIN (
    SELECT city, neighborhood, avg(long) AS long, avg(lat) AS lat FROM raw_listings GROUP BY 1, 2
) m USING (city, neighborhood)
"""

FILLED_BUILDING_ATTRIBUTES = f"""
SELECT link, timestamp, {_building_attributes("Not a land")} FROM raw_listings
"""

MAP_LINK_VERDICTS = r"""
WITH numbered AS (
    SELECT *, regexp_extract_all(google_maps_locatoin_link, '-?[0-9]+\.[0-9]+') AS numbers
    FROM raw_listings WHERE google_maps_locatoin_link IS NOT NULL
), paired AS (
    SELECT link, timestamp, long, lat, numbers[2]::DOUBLE AS link_long,
           if(len(numbers) > 1, numbers[1]::DOUBLE, NULL) AS link_lat
    FROM numbered
)
SELECT *, CASE
    WHEN link_lat IS NULL THEN 'no_pair'
    WHEN long IS NULL OR lat IS NULL THEN 'missing'
    WHEN abs(lat - link_lat) <= 1e-6 AND abs(long - link_long) <= 1e-6 THEN 'same'
    WHEN abs(lat - link_long) <= 1e-6 AND abs(long - link_lat) <= 1e-6 THEN 'swapped'
    ELSE 'different' END AS verdict
FROM paired
"""

OVERLONG_VALUES = f"""
WITH limited AS (
    SELECT batch_date, id, timestamp, column_name, 255 AS max_length, text
    FROM raw_listings UNPIVOT (text FOR column_name IN ({VARCHAR_255_COLUMNS_SQL}))
    UNION ALL
    SELECT batch_date, id, timestamp, column_name, 50, text
    FROM raw_listings UNPIVOT (text FOR column_name IN ({DETAIL_COLUMNS_SQL}))
)
SELECT * EXCLUDE (text), length(text)::INT AS actual_length
FROM limited WHERE length(text) > max_length
"""

EARLIEST_SCRAPES = """
SELECT id, timestamp, batch_date, price, title, owner,
       count(*) OVER listing AS scrapes,
       count(DISTINCT timestamp) OVER listing AS sightings,
       max(timestamp) OVER listing AS last_seen
FROM raw_listings WHERE id IS NOT NULL
WINDOW listing AS (PARTITION BY id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY timestamp, batch_date, price, title, owner) = 1
"""

PRICE_OBSERVATIONS = f"""
SELECT id, timestamp, max({_PRICE}) AS price
FROM raw_listings WHERE id IS NOT NULL AND {_PRICE} > 0 GROUP BY id, timestamp
"""

PRICE_PERIODS = f"""
WITH marked AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY id ORDER BY timestamp) AS changed
    FROM ({PRICE_OBSERVATIONS})
), versioned AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY id ORDER BY timestamp)::INT AS version
    FROM marked
), runs AS (
    SELECT id, version, price, min(timestamp) AS valid_from, count(*) AS sightings
    FROM versioned GROUP BY ALL
)
SELECT id, version, price, lag(price) OVER listing AS previous_price,
       valid_from, lead(valid_from) OVER listing AS valid_to, sightings
FROM runs WINDOW listing AS (PARTITION BY id ORDER BY version)
"""

NULL_PROFILE = """
WITH flags AS (
    UNPIVOT (SELECT batch_date, COLUMNS(* EXCLUDE (batch_date)) IS NULL FROM raw_listings)
    ON COLUMNS(* EXCLUDE (batch_date)) INTO NAME column_name VALUE missing
), shares AS (
    SELECT batch_date, column_name, count(*) AS row_count, count(*) FILTER (missing) AS null_count,
           null_count / row_count AS null_share
    FROM flags GROUP BY batch_date, column_name
)
SELECT *, lag(null_share) OVER (PARTITION BY column_name ORDER BY batch_date) AS previous_null_share
FROM shares
"""

# Exact values of the counts that approx_dimension_growth estimates.
EXACT_DIMENSION_GROWTH = f"""
SELECT days.batch_date, count(*) AS scrapes, count(DISTINCT id) AS listings,
       count(DISTINCT owner_link) AS owners, count(DISTINCT row({LOCATION_COLUMNS_SQL})) AS locations,
       count(DISTINCT timestamp) AS instants
FROM (SELECT DISTINCT batch_date FROM raw_listings) days
JOIN raw_listings ON raw_listings.batch_date <= days.batch_date
GROUP BY 1
"""
