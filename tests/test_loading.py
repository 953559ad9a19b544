import re
from datetime import date, datetime
from pathlib import Path
from statistics import fmean

import pytest
from pyspark.sql.functions import raise_error

from housemill.jobs import daily, key_index, load
from housemill.jobs.key_index import KeyIndex
from housemill.operators.constraints import (
    ConstraintViolation,
    audit,
    validate_key_constraints,
)
from housemill.operators.star import flatten
from housemill.plans import loading
from housemill.plans.loading_sql import NEW_LISTINGS
from housemill.schemas import (
    BUILDING_COLUMNS,
    DATES,
    DETAIL_PAGES,
    DETAILS,
    DIMENSIONS,
    FACT,
    LISTING_VALUES,
    LOCATION,
    MAP_LINK,
    MAX_LENGTHS,
    PROPERTY,
    RAW_LISTINGS,
    SEARCH_PAGES,
    WAREHOUSE_TABLES,
)
from housemill.sources.shards import SHARD_SCHEMA
from housemill.sources.warehouse import Warehouse, empty_tables
from tests.site import (
    ORIGIN,
    render_ad_page,
    render_card,
    make_fetch,
    read_records,
    render_search_page,
)
from tests.support import (
    assert_same_rows,
    make_data_folder,
    make_df,
    select_fields,
    make_raw_listing,
    read_shard_records,
    query_duckdb,
    read_table_rows,
)

KEYS = ("property_id", "location_id", "date_id")


@pytest.fixture
def warehouse(spark, tmp_path):
    created = Warehouse(spark, str(tmp_path / "warehouse"))
    created.create()
    return created


def load_rows(warehouse, *rows):
    return load.load_batches(make_df(warehouse.spark, RAW_LISTINGS, rows), warehouse)


def listings(warehouse, *columns):
    return sorted(flatten(warehouse.tables(), ["id", *columns]).collect())


def collect_audit_violations(warehouse):
    return (
        audit(warehouse.tables())
        .filter("violations > 0 and rule != 'null_reference'")
        .collect()
    )


def test_a_load_keeps_first_sightings_and_a_repeat_writes_no_file(warehouse, tmp_path):
    rows = [
        make_raw_listing(1, description=None, long=35.1),
        make_raw_listing(
            1, price="20,000", timestamp=datetime(2025, 3, 1, 9), long=35.2
        ),
        make_raw_listing(2, link="same", bedrooms="1 Bedroom", long=None),
        make_raw_listing(3, link="same", bedrooms="Studio", long=35.7),
        make_raw_listing(4, title="🏡" * 256, long=None),
        make_raw_listing(5, title="🏡" * 255, long=None),
    ]
    load_rows(warehouse, *rows)
    assert listings(warehouse, "price", "bedrooms") == [
        (1, 50_000, "Not a Building"),
        (2, 50_000, "1 Bedroom"),
        (3, 50_000, "Studio"),
        (5, 50_000, "Not a Building"),
    ]
    assert warehouse.spark.read.parquet(load.quarantine_path(warehouse)).first().id == 4
    assert not collect_audit_violations(warehouse)

    files = set(tmp_path.rglob("*"))
    assert not any(load_rows(warehouse, *reversed(rows)).counts.values())
    assert set(tmp_path.rglob("*")) == files


def test_rows_that_arrive_alike_are_told_apart_by_their_values(warehouse):
    titles = ["b", None, "a", "c"]
    load_rows(
        warehouse,
        make_raw_listing(99),
        *(make_raw_listing(at, title=t) for at in range(8) for t in titles),
    )
    assert listings(warehouse, "title") == [
        *((at, "a") for at in range(8)),
        (99, "Flat"),
    ]


def test_a_known_id_keeps_its_price_but_still_adds_dimension_rows(warehouse):
    load_rows(warehouse, make_raw_listing(1))
    merge = load_rows(warehouse, make_raw_listing(1, price="60,000", title="Renamed"))
    assert merge.counts == {DETAILS: 0, LOCATION: 0, DATES: 0, PROPERTY: 1, FACT: 0}
    assert listings(warehouse, "price", "title") == [(1, 50_000, "Flat")]


def test_a_dangling_reference_never_adopts_a_new_row(spark, warehouse):
    warehouse.append(FACT, make_df(spark, FACT, [{"id": 9, "location_id": 1}]))
    load_rows(warehouse, make_raw_listing(1))
    assert listings(warehouse, "city") == [(1, "Velmora"), (9, None)]


@pytest.mark.parametrize("failing", [LOCATION, FACT], ids=lambda table: table.name)
def test_a_restart_finishes_a_broken_load_and_keeps_its_keys(
    warehouse, monkeypatch, failing
):
    rows = [
        make_raw_listing(at, bedrooms=str(at % 3), long=float(at % 4))
        for at in range(12)
    ]
    append = Warehouse.append

    def break_down(self, table, additions):
        if table == failing:
            raise OSError("storage is down")
        append(self, table, additions)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "append", break_down)
        load_rows(warehouse, *rows)
    assert not collect_audit_violations(warehouse)
    details = read_table_rows(warehouse.location, DETAILS)

    load_rows(warehouse, *rows)
    assert read_table_rows(warehouse.location, DETAILS) == details
    assert [len(read_table_rows(warehouse.location, t)) for t in WAREHOUSE_TABLES] == [
        3,
        4,
        1,
        12,
        12,
    ]
    assert not collect_audit_violations(warehouse)


@pytest.mark.parametrize(
    ("facts", "complaint"),
    [
        ([{"id": 1}], "id: 1 repeated_key"),
        ([{"id": 2}, {"id": 2}], "id: 1 repeated_key"),
        ([{"id": None}], "id: 1 null_key"),
        ([{"id": 2, "date_id": 5}], "date_id: 1 dangling"),
    ],
)
def test_unsound_additions_are_refused(spark, facts, complaint):
    stored = {
        **empty_tables(spark),
        FACT: make_df(spark, FACT, [{"id": 1, "location_id": 77}]),
    }
    with pytest.raises(ConstraintViolation, match=f"^fact_listing.{complaint}$"):
        validate_key_constraints({FACT: make_df(spark, FACT, facts)}, stored)


def test_a_backfill_loads_only_its_range_and_reports_empty_days(spark, warehouse):
    rows = [make_raw_listing(day, batch_date=date(2025, 3, day)) for day in (1, 2, 4)]
    rows.append(make_raw_listing(None, batch_date=date(2025, 3, 3)))
    raw = make_df(spark, RAW_LISTINGS, rows)
    report = load.backfill(raw, warehouse, date(2025, 3, 2), date(2025, 3, 3))
    facts = report.filter(f"table_name = '{FACT.name}'").drop("table_name")
    assert sorted(facts.collect()) == [
        (date(2025, 3, 2), 1, 1, 1),
        (date(2025, 3, 3), 0, 0, 1),
    ]
    assert listings(warehouse) == [(2,)]


def reference_clean(records):
    """The cleaning recipe in plain Python, for one batch and without price bands."""

    def digits(text):
        return re.sub("[^0-9٠-٩]", "", text or "")

    distinct = {
        tuple(record.get(name) for name in SHARD_SCHEMA.names) for record in records
    }
    rows = [dict(zip(SHARD_SCHEMA.names, values)) for values in distinct]
    rows = [row for row in rows if None not in (row["id"], row["owner"])]
    fillers = {
        "images": "No Images",
        MAP_LINK: "Unavailable Link",
        "zoned_for": "Not a land",
        **dict.fromkeys(
            ("facade", "property_mortgaged", "payment_method", "nearby"), "Unknown"
        ),
        **dict.fromkeys(BUILDING_COLUMNS, "Not a Building"),
    }
    for row in rows:
        place = row["city"], row["neighborhood"]
        around = [
            r
            for r in rows
            if None not in place and (r["city"], r["neighborhood"]) == place
        ]
        known = {
            axis: [r[axis] for r in around if r[axis] is not None]
            for axis in ("long", "lat")
        }
        gaps = fillers | {
            axis: fmean(values) for axis, values in known.items() if values
        }
        if row["zoned_for"] == "Not a Land":
            gaps |= dict.fromkeys(BUILDING_COLUMNS, "Unknown")
        filled = {
            name: gaps.get(name) if value is None else value
            for name, value in row.items()
        }
        area = digits(
            row["surface_area"] if row["land_area"] is None else row["land_area"]
        )
        if filled["number_of_floors"] == "Unknown":
            filled["number_of_floors"] = "1 Floor"
        if None not in (filled["long"], filled["lat"]) and area and int(area) < 2**31:
            yield filled | {
                "price": float(digits(row["price"]) or 0),
                "area": int(area),
            }


def expected_loaded_rows(records):
    """What a full load of the records must give back: each id's first cleaned row that fits."""
    loadable = [
        row
        for row in reference_clean(records)
        if all(len(row[name] or "") <= limit for name, limit in MAX_LENGTHS.items())
    ]
    loadable.sort(
        key=lambda row: [(row[c] is None, row[c]) for c in LISTING_VALUES], reverse=True
    )
    return select_fields(
        {row["id"]: row for row in loadable}.values(), "id", *LISTING_VALUES
    )


def without_null_words(record):
    return {
        name: None if value in ("N/A", "None") else value
        for name, value in record.items()
    }


def test_the_first_crawl_loads_what_the_pages_show(spark, rough_dir):
    expected = expected_loaded_rows(map(without_null_words, read_records(rough_dir)))
    assert expected
    assert_same_rows(
        loading.initial_pages_to_warehouse(spark, rough_dir).drop(*KEYS), expected
    )


def test_the_full_load_loses_nothing_and_keys_from_one(spark, data_dir, warehouse):
    load_rows(warehouse, make_raw_listing(1))
    loaded = loading.initial_warehouse_load(spark, data_dir, output=warehouse.location)
    assert_same_rows(
        loaded.drop(*KEYS), expected_loaded_rows(read_shard_records(data_dir))
    )
    assert loaded.filter("isnull(date_id) != isnull(timestamp)").isEmpty()
    for dimension in DIMENSIONS:
        stored = read_table_rows(warehouse.folder_of(dimension), dimension)
        rows = [tuple(row.values()) for row in stored]
        assert sorted(row[0] for row in rows) == list(
            range(1, len({row[1:] for row in rows}) + 1)
        )


def test_the_daily_run_loads_what_the_pages_show(spark, rough_dir, tmp_path):
    batches = [
        without_null_words(record) | {"batch_date": record["crawl_date"]}
        for record in read_records(rough_dir)
    ]
    expected = query_duckdb(
        make_data_folder(tmp_path, rough_dir, raw_listings=batches), NEW_LISTINGS
    )
    assert expected
    assert_same_rows(
        loading.daily_pages_to_warehouse(spark, rough_dir).drop(*KEYS), expected
    )


def run_one_day(warehouse, tmp_path):
    ad = render_ad_page(1, "None", {"Surface Area": "90"})
    search = [
        make_fetch(
            1,
            "search",
            render_search_page(
                render_card("/a", "50,000"), render_card("/a", "50,000")
            ),
        )
    ]
    load.run_daily(
        make_df(warehouse.spark, SEARCH_PAGES, search),
        make_df(warehouse.spark, DETAIL_PAGES, [make_fetch(1, f"{ORIGIN}/a", ad)]),
        str(tmp_path / "staging"),
        warehouse,
    )


def test_each_daily_stage_is_retried_once_without_doubling(
    warehouse, tmp_path, monkeypatch
):
    calls = []

    def failing_once_at_its_end(stage):
        def run(*arguments):
            result = stage(*arguments)
            calls.append(stage.__name__)
            if calls.count(stage.__name__) == 1:
                raise OSError("lost the connection")
            return result

        return run

    for stage in (load.scrape_daily, load.load_batches):
        monkeypatch.setattr(load, stage.__name__, failing_once_at_its_end(stage))
    run_one_day(warehouse, tmp_path)
    assert calls == ["scrape_daily"] * 2 + ["load_batches"] * 2
    assert listings(warehouse, "title", "area") == [(1, None, 90)]
    assert [
        len(read_table_rows(warehouse.location, table)) for table in WAREHOUSE_TABLES
    ] == [1] * 5


def test_a_scrape_that_keeps_failing_stops_the_day(warehouse, tmp_path, monkeypatch):
    def fail(*_):
        raise OSError("storage is down")

    monkeypatch.setattr(load, "scrape_daily", fail)
    with pytest.raises(OSError):
        run_one_day(warehouse, tmp_path)
    assert listings(warehouse) == []


@pytest.mark.parametrize("stop", ["before the load", "before the log"])
def test_each_crawl_day_is_run_once_and_logged_only_when_loaded(
    warehouse, tmp_path, monkeypatch, stop
):
    days = [date(2025, 3, day) for day in (1, 2, 3)]
    shown = [["/1", "/1", "/long"], [], ["/1", "/2"]]
    ads = {"/1": (1, "Flat"), "/2": (2, "Flat"), "/long": (3, "x" * 256)}
    search = [
        make_fetch(
            at,
            "search",
            render_search_page(*(render_card(href, "50,000") for href in hrefs)),
            crawl_date=day,
        )
        for at, (day, hrefs) in enumerate(zip(days, shown))
    ]
    fetched = [(day, href) for day, hrefs in zip(days, shown) for href in hrefs]
    details = [
        make_fetch(
            at,
            ORIGIN + href,
            render_ad_page(*ads[href], {"Surface Area": "90"}),
            crawl_date=day,
        )
        for at, (day, href) in enumerate(fetched)
    ]
    spark = warehouse.spark
    pages = make_df(spark, SEARCH_PAGES, search), make_df(spark, DETAIL_PAGES, details)
    staging = str(tmp_path / "staging")
    run_daily = load.run_daily
    ran = []

    def stopping_once_on_the_last_day(*arguments):
        ran.append(arguments[4])
        if ran == days:
            if stop == "before the log":
                run_daily(*arguments)
            raise OSError("the application was killed")
        return run_daily(*arguments)

    monkeypatch.setattr(load, "run_daily", stopping_once_on_the_last_day)
    with pytest.raises(OSError):
        daily.run_due_days(*pages, staging, warehouse)
    assert daily.run_due_days(*pages, staging, warehouse, last=days[1]).count() == 2
    assert sorted(daily.run_due_days(*pages, staging, warehouse).collect()) == [
        (days[0], 3, 2, 1, 1, 1, 1, 1, 1, 1),
        (days[1], 0, 0, 0, 0, 0, 0, 0, 0, 1),
        (days[2], 2, 2, 0, 0, 0, 0, 1, 1, 2),
    ]
    assert ran == [*days, days[2]]
    assert len(list(tmp_path.glob("staging/listings/crawl_date=*"))) == 2


def test_a_later_load_reads_no_stored_text_and_leaves_no_scratch(
    warehouse, written_plans
):
    load_rows(warehouse, make_raw_listing(1))
    written_plans.clear()
    assert (
        load_rows(warehouse, make_raw_listing(1), make_raw_listing(2)).counts[PROPERTY]
        == 1
    )
    plans = "".join(written_plans.values())
    scans = re.findall(r"FileScan parquet \S*\[(.*?)\].*/warehouse/(\w+)", plans)
    assert "key_index" in {table for _, table in scans}
    assert not any("description" in columns for columns, _ in scans)
    assert {Path(path).exists() for path in written_plans if "/stage-" in path} == {
        False
    }


@pytest.mark.parametrize("buckets", [3, 16])
def test_a_merge_shuffles_no_stored_identity_or_id(
    spark, warehouse, like_a_cluster, written_plans, buckets
):
    KeyIndex.rebuild(warehouse, buckets)
    load_rows(warehouse, *(make_raw_listing(at, long=at / 9) for at in range(40)))
    written_plans.clear()
    counts = load_rows(
        warehouse, *(make_raw_listing(at, long=at / 9) for at in range(50))
    ).counts
    assert counts == {DETAILS: 0, LOCATION: 10, DATES: 0, PROPERTY: 10, FACT: 10}
    plans = "".join(written_plans.values())
    scan = r".*FileScan .*/key_index/\w+/(\w+)"
    in_place = re.findall(
        rf"SortMergeJoin .*LeftSemi\n(?:.*- (?:Sort|Filter) .*\n)*{scan}", plans
    )
    assert in_place == re.findall(scan, plans)
    assert set(in_place) == {table.name for table in WAREHOUSE_TABLES}
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


@pytest.mark.parametrize("trouble", ["behind", "doubled", "replaced"])
def test_kept_identities_are_mended_before_they_are_used(
    spark, warehouse, monkeypatch, trouble
):
    load_rows(warehouse, make_raw_listing(1))
    if trouble == "replaced":
        ad = read_table_rows(warehouse.location, PROPERTY)[0] | {
            "link": make_raw_listing(2)["link"]
        }
        warehouse.replace({PROPERTY: make_df(spark, PROPERTY, [ad])})
    else:
        _, merge = load.plan_batches(
            make_df(spark, RAW_LISTINGS, [make_raw_listing(2)]), warehouse
        )
        assert PROPERTY in load.append_tables(merge, warehouse)
    if trouble == "doubled":
        with monkeypatch.context() as patch, pytest.raises(TypeError):
            patch.setattr(key_index, "write_json", None)
            KeyIndex.open(warehouse)
    counts = load_rows(warehouse, make_raw_listing(2)).counts
    assert (counts[PROPERTY], counts[FACT]) == (0, 1)


def test_a_failed_replacement_leaves_the_old_five_tables(spark, warehouse):
    load_rows(warehouse, make_raw_listing(1))
    broken = warehouse.table(FACT).withColumn("price", raise_error("storage is down"))
    with pytest.raises(Exception, match="storage is down"):
        warehouse.replace({**empty_tables(spark), FACT: broken})
    assert listings(warehouse, "title", "city") == [(1, "Flat", "Velmora")]
    warehouse.replace(empty_tables(spark))
    load_rows(warehouse, make_raw_listing(2))
    assert listings(warehouse, "title", "city") == [(2, "Flat", "Velmora")]


def test_a_dimension_is_extended_once(spark, warehouse):
    pins = make_df(
        spark,
        RAW_LISTINGS,
        [make_raw_listing(1), make_raw_listing(2), make_raw_listing(3, city=None)],
    )
    added = load.extend_dimension(pins, LOCATION, warehouse)
    assert sorted(added.select("location_id", "city").collect()) == [
        (1, None),
        (2, "Velmora"),
    ]
    assert load.extend_dimension(pins, LOCATION, warehouse).isEmpty()
    assert_same_rows(warehouse.table(LOCATION), added)
