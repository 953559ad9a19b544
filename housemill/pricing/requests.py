"""Validation, scoring and unseen-level detection for requests from the two price forms."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, expr, lit, when

from housemill.functions.formatting import money
from housemill.functions.parsing import parse_decimal, parse_integer
from housemill.operators.joins import union_by_name
from housemill.pricing.encoding import unpivot_levels
from housemill.pricing.features import SEGMENTS
from housemill.pricing.model import PriceModel
from housemill.sources.warehouse import Tables

# Each form is named after a segment and asks for that segment's features.
FEATURES_BY_FORM = {features.segment: features for features in SEGMENTS}

_NUMERIC_FIELD_PARSERS = {
    "long": parse_decimal,
    "lat": parse_decimal,
    "area": parse_decimal,
    "bedrooms": parse_integer,
    "bathrooms": parse_integer,
}
NUMERIC_FIELDS = tuple(_NUMERIC_FIELD_PARSERS)

# Response message prefixes.
PRICE_MESSAGES = {
    "property": "Predicted Property Price: ",
    "land": "Predicted Land Price: ",
}
ERROR_MESSAGE = "Prediction Error: "


def validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests, parse their numeric fields and list invalid fields in ``error``.

    A field is invalid if its form requires it and it is null, empty or fails numeric parsing.
    For an unknown form, ``error`` is set to ``form``.
    """

    def parse_field(name: str) -> Column:
        required_by = [
            form
            for form, features in FEATURES_BY_FORM.items()
            if name in features.columns
        ]
        return when(
            col("form").isin(required_by), _NUMERIC_FIELD_PARSERS[name](col(name))
        )

    def build_error_sql(name: str) -> str:
        value_sql = name if name in _NUMERIC_FIELD_PARSERS else f"nullif({name}, '')"
        return f"if({value_sql} is null, '{name}', null)"

    when_clauses = " ".join(
        f"when '{form}' then nullif(concat_ws(',', {', '.join(map(build_error_sql, features.columns))}), '')"
        for form, features in FEATURES_BY_FORM.items()
    )
    return (
        requests.distinct()
        .withColumns({name: parse_field(name) for name in _NUMERIC_FIELD_PARSERS})
        .withColumn("error", expr(f"case form {when_clauses} else 'form' end"))
    )


def score_requests(requests: DataFrame, models: Mapping[str, PriceModel]) -> DataFrame:
    """Score each request with its form's model, or report its validation errors.

    Predictions are rounded to two decimal places. ``models`` needs an entry for each known form
    in ``requests``.
    """
    df = validate_requests(requests)
    prediction = lit(None)
    message_prefix = lit(None)
    for form, model in models.items():
        df = model.predict(df, f"{form}_prediction")
        is_valid_for_form = expr(f"form = '{form}' and error is null")
        prediction = when(is_valid_for_form, col(f"{form}_prediction")).otherwise(
            prediction
        )
        message_prefix = when(is_valid_for_form, PRICE_MESSAGES[form]).otherwise(
            message_prefix
        )
    message = coalesce(
        concat(lit(ERROR_MESSAGE), "error"),
        concat(message_prefix, money(col("prediction"))),
    )
    responses_df = df.select(
        "request_id", "form", "error", F.round(prediction, 2).alias("prediction")
    )
    return responses_df.withColumn("message", message)


def find_unseen_levels(requests: DataFrame, tables: Tables) -> DataFrame:
    """Return submitted categorical values that are absent from each form's training data."""
    reports = []
    for form, features in FEATURES_BY_FORM.items():
        form_requests_df = requests.filter(col("form") == form).distinct()
        request_levels_df = (
            unpivot_levels(form_requests_df, features.categorical, "received_at")
            .filter("level != ''")
            .groupBy("column_name", "level")
            .agg(
                count("*").alias("requests"),
                F.min("received_at").alias("first_received"),
            )
        )
        train_levels_df = unpivot_levels(
            features.rows(tables), features.categorical
        ).distinct()
        reports.append(
            request_levels_df.join(
                train_levels_df, ["column_name", "level"], "left_anti"
            ).selectExpr(
                f"'{form}' form",
                "column_name field",
                "level value",
                "requests",
                "first_received",
            )
        )
    return union_by_name(reports)
