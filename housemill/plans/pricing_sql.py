"""DuckDB SQL for the :mod:`housemill.plans.pricing` outputs that do not require a fitted model."""

from housemill.plans.features_sql import LAND_FEATURE_ROWS, PROPERTY_FEATURE_ROWS

_LOCATION_AND_AREA_FIELDS = ("long", "lat", "city", "neighborhood", "area")
_BUILDING_FIELDS = (
    "subcategory",
    "facade",
    "bedrooms",
    "bathrooms",
    "furnished",
    "floor",
    "building_age",
)


def _parse_decimal(column: str) -> str:
    format_check = rf"regexp_full_match({column}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
    cast_expr = f"try_cast({column} AS DOUBLE)"
    is_required = "form IN ('land', 'property')"
    return f"if({is_required} AND {format_check} AND isfinite({cast_expr}), {cast_expr}, NULL) AS {column}"


def _parse_integer(column: str) -> str:
    format_check = f"regexp_full_match({column}, ' *[+-]?[0-9]+ *')"
    return f"if(form = 'property' AND {format_check}, try_cast({column} AS INT), NULL) AS {column}"


def _invalid_fields(*columns: str) -> str:
    error_exprs = ", ".join(
        f"if(coalesce({column}::TEXT, '') = '', '{column}', NULL)" for column in columns
    )
    return f"nullif(concat_ws(',', {error_exprs}), '')"


VALIDATED_REQUESTS = f"""
WITH typed AS (
    SELECT DISTINCT * REPLACE ({_parse_decimal("long")}, {_parse_decimal("lat")}, {_parse_decimal("area")},
                               {_parse_integer("bedrooms")}, {_parse_integer("bathrooms")})
    FROM price_requests
)
SELECT request_id, form,
       CASE form WHEN 'land' THEN {_invalid_fields(*_LOCATION_AND_AREA_FIELDS, "zoned_for")}
                 WHEN 'property' THEN {_invalid_fields(*_LOCATION_AND_AREA_FIELDS, *_BUILDING_FIELDS)}
                 ELSE 'form' END AS error,
       long, lat, area, bedrooms, bathrooms
FROM typed
"""


def _unseen_levels_sql(form: str, training_query: str, *fields: str) -> str:
    unpivot_clause = (
        f"UNPIVOT (value FOR field IN (city, neighborhood, {', '.join(fields)}))"
    )
    return f"""
    SELECT form, field, value,
           count(DISTINCT request_id) AS requests, min(received_at) AS first_received
    FROM (FROM price_requests {unpivot_clause})
    ANTI JOIN (FROM ({training_query}) {unpivot_clause}) USING (field, value)
    WHERE form = '{form}' AND value <> '' GROUP BY ALL
    """


UNSEEN_LEVELS = f"""
{_unseen_levels_sql("land", LAND_FEATURE_ROWS, "zoned_for")}
UNION ALL
{_unseen_levels_sql("property", PROPERTY_FEATURE_ROWS, *_BUILDING_FIELDS)}
"""
