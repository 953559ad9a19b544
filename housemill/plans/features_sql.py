"""DuckDB SQL equivalents of the queries in :mod:`housemill.plans.features`."""

from housemill.plans.reports_sql import FLAT_LISTINGS, SEGMENT

ALL_FEATURE_ROWS = f"""
SELECT id, long, lat, city, neighborhood, area, subcategory, facade, payment_method,
       bedrooms, bathrooms, furnished, floor, building_age, price
FROM ({FLAT_LISTINGS})
"""

FIRST_FEATURE_ROWS = f"{ALL_FEATURE_ROWS} ORDER BY id LIMIT 5"

LAND_FEATURE_ROWS = f"""
SELECT id, long, lat, city, neighborhood, area, zoned_for, price
FROM ({FLAT_LISTINGS}) WHERE subcategory = 'Lands for Sale'
"""

PROPERTY_FEATURE_ROWS = f"""
SELECT * EXCLUDE (payment_method) FROM ({ALL_FEATURE_ROWS}) WHERE subcategory <> 'Lands for Sale'
"""


def _impute_and_centre(name: str) -> str:
    return f"coalesce({name}, avg({name}) OVER ()) - avg({name}) OVER () AS {name}"


def _z_score(name: str) -> str:
    has_variance = f"min({name}) OVER () < max({name}) OVER ()"
    return f"if({has_variance}, {name} / stddev_pop({name}) OVER (), 0) AS {name}_z"


def _impute_mode(name: str) -> str:
    return f"""coalesce({name}, (
        SELECT {name} FROM centred WHERE {name} IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS {name}"""


SCALED_FEATURES = f"""
WITH centred AS (
    SELECT * REPLACE ({_impute_and_centre("long")}, {_impute_and_centre("lat")}, {_impute_and_centre("area")})
    FROM ({ALL_FEATURE_ROWS})
)
SELECT id, {_z_score("long")}, {_z_score("lat")}, {_z_score("area")},
       {", ".join(map(_impute_mode, ("city", "neighborhood", "subcategory", "facade")))}
FROM centred
"""

_CATEGORICAL = [
    "city",
    "neighborhood",
    "subcategory",
    "facade",
    "payment_method",
    "bedrooms",
    "bathrooms",
    "furnished",
    "floor",
    "building_age",
]

ONE_HOT_SLOTS = f"""
WITH cells AS (
    SELECT id, feature, level
    FROM ({ALL_FEATURE_ROWS}) UNPIVOT (level FOR feature IN ({", ".join(_CATEGORICAL)}))
), levels AS (
    SELECT feature, level FROM cells GROUP BY feature, level
    QUALIFY count(*) OVER (PARTITION BY feature) <= 25
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY list_position({_CATEGORICAL}, feature), level) - 1 AS slot
    FROM levels
), filled AS (
    SELECT id, list(slot::INT ORDER BY slot) AS slots
    FROM cells JOIN numbered USING (feature, level) GROUP BY id
)
SELECT id, (SELECT count(*) FROM levels)::INT AS width, coalesce(slots, []) AS slots
FROM fact_listing LEFT JOIN filled USING (id)
"""

ENCODED_NEIGHBORHOODS = f"""
WITH folded AS (
    SELECT id, ((id % 10 + 10) % 10)::INT AS fold, neighborhood, price FROM ({FLAT_LISTINGS})
), with_prior AS (
    SELECT *, (SELECT avg(price) FROM folded t WHERE t.fold <> r.fold) AS overall FROM folded r
), with_totals AS (
    SELECT *, (SELECT [coalesce(sum(price), 0), count(price)] FROM folded t
               WHERE t.fold <> r.fold AND t.neighborhood = r.neighborhood) AS totals
    FROM with_prior r
)
SELECT id, fold, neighborhood, (totals[1] + 10 * overall) / (totals[2] + 10) AS encoded
FROM with_totals
"""

CITY_MEAN_METRICS = f"""
WITH folded AS (
    SELECT {SEGMENT} AS segment, city, (id % 10 + 10) % 10 AS fold, price
    FROM ({FLAT_LISTINGS}) WHERE price IS NOT NULL AND subcategory IS NOT NULL
), predicted AS (
    SELECT *, price - coalesce(
        (SELECT avg(price) FROM folded t
         WHERE t.fold <> r.fold AND t.segment = r.segment AND t.city = r.city),
        (SELECT avg(price) FROM folded t WHERE t.fold <> r.fold AND t.segment = r.segment)) AS miss
    FROM folded r
), per_fold AS (
    SELECT segment, fold::TEXT AS fold, count(*) AS listings, avg(abs(miss)) AS mae,
           avg(miss * miss) AS mse, sqrt(mse) AS rmse,
           if(count(DISTINCT price) > 1, 1 - mse / var_pop(price), NULL) AS r2
    FROM predicted WHERE miss IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM per_fold
UNION ALL
SELECT segment, 'mean', sum(listings)::BIGINT, avg(mae), avg(mse), avg(rmse), avg(r2)
FROM per_fold GROUP BY segment
"""
