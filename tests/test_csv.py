"""Tests for CSV staging and shards. The edge-case strings and files are synthetic."""

import csv
import io
import random
from collections import Counter
from dataclasses import replace
from datetime import date, datetime

import pytest

from housemill.jobs import scrape as scrape_job
from housemill.plans import scraping
from housemill.schemas import (
    DETAIL_PAGES,
    LISTING_FILES,
    RAW_LISTINGS,
    SEARCH_PAGES,
    make_schema,
)
from housemill.sources import shards, staging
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
    collect_rows,
    make_raw_listing,
    read_shard_records,
)

EDGE_CASE_FRAGMENTS = [
    *',"\\\n\r\t #=;\0é',
    "\r\n",
    '""',
    "شقة",
    "🏡",
    "\N{BYTE ORDER MARK}",
    "null",
    "a",
]


def make_edge_case_texts(count):
    rng = random.Random(4)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 6)))
        for _ in range(count)
    ]


def read_csv_rows(path):
    with path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.DictReader(csv_file))


def test_staging_round_trip_preserves_values(spark, tmp_path):
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 1)
    rows = [
        make_raw_listing(
            i, title=text, additional_amenities=text, long=i / 7e9, timestamp=timestamp
        )
        for i, text in enumerate(
            [*EDGE_CASE_FRAGMENTS, *make_edge_case_texts(3_000), "x" * 300_000, None]
        )
    ]
    raw_df = make_df(spark, RAW_LISTINGS, rows)
    staging.write_csv_batches(raw_df, str(tmp_path), "batch_date")
    assert_same_rows(
        staging.read_csv(spark, str(tmp_path), RAW_LISTINGS.schema), raw_df
    )


def test_overwriting_batch_preserves_other_partitions(spark, tmp_path):
    def write_batches(*rows):
        staging.write_csv_batches(
            make_df(spark, RAW_LISTINGS, rows), str(tmp_path), "batch_date"
        )

    write_batches(
        make_raw_listing(1),
        make_raw_listing(2),
        make_raw_listing(3, batch_date=date(2025, 3, 2)),
    )
    write_batches(make_raw_listing(4, title=""))
    staged_df = staging.read_csv(spark, str(tmp_path), RAW_LISTINGS.schema)
    assert sorted(staged_df.select("id", "title").collect()) == [(3, "Flat"), (4, None)]


def test_shard_columns_are_resolved_by_per_file_header(spark, tmp_path):
    files = {
        "a.csv": 'id,title,Furnished?\n0,1,"two\nlines, ""quoted"" \\",Yes\n\n1,N/A, x ,No,extra\n',
        "b.csv": '\N{BYTE ORDER MARK}"Furnished?",Unknown,id\r\n0,None,x,2.5\r\n1,"cut sho',
        "c.csv": "id,title\n",
        "d.csv": "",
        "e.csv.bak": "id\n0,9\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content, encoding="utf-8", newline="")
    records_df = shards.read_shards(spark, shards.ShardFolder(str(tmp_path)))
    records_df = records_df.orderBy("file_path", "row_no")
    assert records_df.select("row_no", "id", "title", "furnished").collect() == [
        (0, 1, 'two\nlines, "quoted" \\', "Yes"),
        (1, None, " x ", "No"),
        (0, None, None, None),
        (1, None, None, "cut sho"),
    ]


def test_unpacking_and_reading_archived_shards_preserves_values(spark, tmp_path):
    texts = [*make_edge_case_texts(2_000), '"' * 100_000]
    content = io.StringIO()
    csv.writer(content).writerows([("b", "a"), *((text, text[::-1]) for text in texts)])
    archive = [{"file_id": -7, "file_name": "x.csv", "content": content.getvalue()}]
    unpacked = shards.unpack_shards(
        make_df(spark, LISTING_FILES, archive), str(tmp_path / "shards")
    )
    folder = replace(unpacked, leading_index=False)
    records_df = shards.read_shards(spark, folder, make_schema("ab"), null_words=())
    actual_df = records_df.select(shards.unpacked_file_id(), "row_no", "b", "a")
    assert sorted(actual_df.collect()) == [
        (-7, i, text, text[::-1]) for i, text in enumerate(texts)
    ]


def test_stored_shards_match_standard_csv_reader(spark, data_dir):
    assert_same_rows(
        scraping.read_listing_shards(spark, data_dir), read_shard_records(data_dir)
    )


def test_daily_csv_contains_every_card_joined_to_detail_page(
    spark, rough_dir, tmp_path
):
    for _ in range(2):
        actual_df = scraping.daily_scrape_to_csv(spark, rough_dir, output=str(tmp_path))
    expected = read_records(rough_dir)
    assert_same_rows(actual_df, select_fields(expected, *actual_df.columns))
    links = [
        row
        for path in tmp_path.glob("links/crawl_date=*/*.csv")
        for row in read_csv_rows(path)
    ]
    assert Counter(row["link"] for row in links) == Counter(
        row["link"] for row in expected
    )


def test_shards_contain_every_card_joined_to_detail_page(spark, rough_dir):
    actual_df = scraping.initial_scrape_to_shards(spark, rough_dir).drop("file_name")
    assert_same_rows(
        actual_df, select_fields(read_records(rough_dir), *actual_df.columns)
    )


def test_shards_are_size_limited_complete_and_overwritten_on_rerun(spark, tmp_path):
    details_df = make_df(spark, DETAIL_PAGES, [])
    for card_count in (3_200, 2_500):
        search_rows = [
            make_fetch(
                1,
                "search",
                render_search_page(*[render_card("/same", "1")] * card_count),
            )
        ]
        scrape_job.scrape_to_shards(
            make_df(spark, SEARCH_PAGES, search_rows), details_df, str(tmp_path)
        )
    records = collect_rows(scrape_job.read_shard_records(spark, str(tmp_path)))
    assert sorted(record["position"] for record in records) == list(range(1, 2_501))
    assert max(Counter(record["file_name"] for record in records).values()) <= 1_000


def test_each_label_gets_unique_column_name(spark, tmp_path):
    labels = {"City": "a", "city": "b", "Price": "c", "": "d", 'A.`b`,\n"c"': "e"}
    search_df = make_df(
        spark,
        SEARCH_PAGES,
        [make_fetch(1, "search", render_search_page(render_card("/a", "5")))],
    )
    details_df = make_df(
        spark,
        DETAIL_PAGES,
        [make_fetch(1, f"{ORIGIN}/a", render_ad_page(1, "Hut", labels))],
    )
    days = scrape_job.scrape_daily(search_df, details_df, str(tmp_path))
    (written_row,) = (
        row for path in tmp_path.glob("listings/*/*.csv") for row in read_csv_rows(path)
    )
    headers = ["City", "city (2)", "Price (2)", " (2)", 'A.`b`,\n"c"']
    assert [written_row[header] for header in headers] == list(labels.values())
    records_df = scrape_job.read_daily_records(spark, str(tmp_path), days)
    assert records_df.select("city", "price").collect() == [("a", "5")]


def test_daily_scrape_distinguishes_empty_strings_from_nulls(spark, tmp_path):
    folder = make_data_folder(
        tmp_path,
        search_pages=[
            make_fetch(1, "search", render_search_page(render_card("/a", "")))
        ],
        detail_pages=[
            make_fetch(1, f"{ORIGIN}/a", render_ad_page(1, "", {"City": ""}))
        ],
    )
    records_df = scraping.daily_scrape_to_csv(
        spark, folder, output=str(tmp_path / "csv")
    )
    assert records_df.select("title", "price", "city", "furnished").collect() == [
        ("", "", "", None)
    ]
    assert list(tmp_path.glob("csv/listings/*/*.csv"))


def test_oversized_shard_raises_error_with_file_name(spark, tmp_path):
    (tmp_path / "huge.csv").write_text("id\n" + "0,1\n" * 100)
    with pytest.raises(ValueError, match="huge.csv"):
        shards.read_shards(spark, shards.ShardFolder(str(tmp_path), max_file_bytes=400))
