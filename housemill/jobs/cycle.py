"""End-to-end weekly cycle: load listings, release both price models and score requests.

A release is logged only after its weekly load and both training runs succeed, and every attempt
writes to a new folder. An interrupted cycle can therefore be rerun without overwriting any model.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, time, timedelta
from itertools import zip_longest

from pyspark.sql import DataFrame, Row, SparkSession

from housemill.jobs.load import load_batches
from housemill.jobs.train import train_without_tuning
from housemill.operators.joins import union_by_name
from housemill.pricing.model import EmptyTrainingSetError, PriceModel
from housemill.pricing.requests import FEATURES_BY_FORM, score_requests
from housemill.runtime import ScratchScope, map_in_parallel
from housemill.schemas import BIGINT, DATE, TIMESTAMP_NTZ, INT, make_schema
from housemill.sources.folders import join_path
from housemill.sources.tables import read_if_present, create_small_df
from housemill.sources.warehouse import Warehouse

_WEEK = timedelta(days=7)

_TRAIN_ROW_COLUMNS = {form: f"{form}_rows" for form in FEATURES_BY_FORM}
_RELEASE_LOG_SCHEMA = make_schema(
    ("version", "week", "current_from", "folder", *_TRAIN_ROW_COLUMNS.values()),
    version=INT,
    week=DATE,
    current_from=TIMESTAMP_NTZ,
    **dict.fromkeys(_TRAIN_ROW_COLUMNS.values(), BIGINT),
)


def _release_log_path(model_dir: str) -> str:
    return join_path(model_dir, "releases.parquet")


def read_releases(spark: SparkSession, model_dir: str) -> DataFrame:
    """Read the release log: version, week start (Sunday), effective time and training row counts.

    Version 0 has a null ``week`` and no lower bound on its validity period.
    """
    return read_if_present(spark, _release_log_path(model_dir), _RELEASE_LOG_SCHEMA)


def _release(
    warehouse: Warehouse, model_dir: str, version: int, week: date | None
) -> None:
    """Train and release both models on the full warehouse, skipping segments without prices."""
    spark = warehouse.spark
    folder = f"release-{version}-{uuid.uuid4().hex}"

    def train_model(form: str) -> int:
        try:
            return train_without_tuning(
                warehouse, FEATURES_BY_FORM[form], join_path(model_dir, folder, form)
            )
        except EmptyTrainingSetError:
            return 0

    with ScratchScope(spark):
        row_counts = dict(
            zip(
                _TRAIN_ROW_COLUMNS.values(),
                map_in_parallel(spark, train_model, FEATURES_BY_FORM),
            )
        )
    current_from = week and datetime.combine(week + _WEEK, time())
    log_entry = {
        "version": version,
        "week": week,
        "current_from": current_from,
        "folder": folder,
        **row_counts,
    }
    create_small_df(spark, [log_entry], _RELEASE_LOG_SCHEMA).write.mode(
        "append"
    ).parquet(_release_log_path(model_dir))


def release_due_weeks(
    raw_listings: DataFrame, warehouse: Warehouse, model_dir: str
) -> None:
    """Release version 0 if it is missing, then load and release each pending week in order.

    Weeks run from Sunday to Saturday. A late-arriving week that predates the latest release is
    loaded with the next release, since the intervening versions have already been served.
    """
    released_weeks = [
        row.week for row in sorted(read_releases(warehouse.spark, model_dir).collect())
    ]
    if not released_weeks:
        _release(warehouse, model_dir, 0, None)
        released_weeks.append(None)
    week_starts = raw_listings.selectExpr(
        "date_sub(batch_date, dayofweek(batch_date) - 1) week"
    ).dropna()
    pending_filters = []
    for week in sorted(
        {week_start for (week_start,) in week_starts.distinct().collect()}
        - set(released_weeks)
    ):
        pending_filters.append(
            f"batch_date >= date '{week}' and batch_date < date '{week + _WEEK}'"
        )
        if week > (released_weeks[-1] or date.min):
            load_batches(raw_listings.filter(" or ".join(pending_filters)), warehouse)
            _release(warehouse, model_dir, len(released_weeks), week)
            released_weeks.append(week)
            pending_filters = []


def price_by_version(requests: DataFrame, model_dir: str) -> DataFrame:
    """Score each request with the model ``version`` that was active when it was received.

    Valid requests include the model's ``train_rows`` count, and a ``prediction`` unless it is 0.
    """
    spark = requests.sparkSession
    releases = sorted(read_releases(spark, model_dir).collect())
    if not releases:
        raise LookupError(f"{model_dir} has no release yet.")

    def score_period(period: tuple[Row, Row | None]) -> DataFrame:
        release, next_release = period
        period_requests = requests
        for bound, comparison in ((release, ">="), (next_release, "<")):
            if bound and bound.current_from:
                period_requests = period_requests.filter(
                    f"received_at {comparison} timestamp_ntz '{bound.current_from}'"
                )
        trained_forms = [
            form for form, count_col in _TRAIN_ROW_COLUMNS.items() if release[count_col]
        ]
        forms_to_load = [] if period_requests.isEmpty() else trained_forms
        models = {
            f: PriceModel.load(spark, join_path(model_dir, release.folder, f))
            for f in forms_to_load
        }
        row_count_cases = " ".join(
            f"when '{f}' then {release[count_col]}L"
            for f, count_col in _TRAIN_ROW_COLUMNS.items()
        )
        return score_requests(period_requests, models).selectExpr(
            "request_id",
            "form",
            "error",
            f"{release.version} version",
            f"if(error is null, case form {row_count_cases} end, null) train_rows",
            "double(prediction) prediction",
        )

    return union_by_name(
        map_in_parallel(spark, score_period, zip_longest(releases, releases[1:]))
    )


def run_cycle(
    raw_listings: DataFrame, requests: DataFrame, warehouse: Warehouse, model_dir: str
) -> DataFrame:
    """Update the warehouse and model releases from ``raw_listings``, then score the requests."""
    release_due_weeks(raw_listings, warehouse, model_dir)
    return price_by_version(requests, model_dir)
