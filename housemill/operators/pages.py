"""Extracts listing records from stored search result pages and ad pages.

Each page is parsed once, during the scan. Python only extracts strings from the HTML; casting,
exploding and joining are left to Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    map_keys,
    posexplode,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType
from pyspark.sql.pandas.types import to_arrow_type

from housemill.functions.formatting import list_to_text
from housemill.functions.parsing import (
    absolute_url,
    extract_coordinates,
    first_integer,
    id_from_href,
    label_to_name,
)
from housemill.operators.joins import lookup_join
from housemill.operators.markup import Element, Selector, parse_page
from housemill.runtime import checkpoint, spread
from housemill.schemas import MAP_LINK, RECORD_FIELDS, TEXT, make_schema

HTTP_OK = 200
HTTP_BLOCKED = 403

# Parsed results take several times their size as Python objects, so small batches limit memory use.
_PAGE_BATCH_SIZE = 256


@dataclass(frozen=True)
class Site:
    """CSS selectors and settings for a listing site, configurable because markup changes often."""

    origin: str = "https://listings.example.com"
    results: str = "div#serpMainContent, section#serpMainContent"
    card_classes: tuple[str, ...] = ("postListItemData", "postItem")
    card_price: str = "div.priceColor"
    listing_id: str = "div.flexSpaceBetween.borderBottom"
    title: str = "h1.postViewTitle"
    gallery: str = "div.image-gallery-slides"
    description: str = "section#postViewDescription"
    owner_card: str = "section#PostViewOwnerCard"
    map_link: str = "a.map_google"
    attribute_list: str = "ul.flexWrap.mt-8"
    plain_value: str = "p.width-75"
    coordinate_order: tuple[str, str] = ("lat", "long")
    # Every label becomes a CSV column. Exceeding this limit fails instead of dropping labels.
    max_labels: int = 10_000


_CARDS_SCHEMA = ArrayType(make_schema(("href", "price")))
_AD_SCHEMA = make_schema(
    (
        "id",
        "title",
        "images",
        "description",
        "owner",
        "reviews",
        "owner_link",
        MAP_LINK,
        "attributes",
    ),
    images=ArrayType(TEXT),
    attributes=MapType(TEXT, TEXT),
)


def _make_card_parser(site: Site) -> Callable[[Element], list[dict]]:
    results = Selector(site.results)
    price = Selector(site.card_price)
    cards = Selector(", ".join(f"a.{name}" for name in site.card_classes))

    def parse_cards(page: Element) -> list[dict]:
        return [
            {"href": href, "price": price.text(card)}
            for card in cards.all(results.first(page))
            if (href := card.attribute("href")) is not None
        ]

    return parse_cards


def _make_attribute_parser(site: Site) -> Callable[[Element], dict[str, str | None]]:
    attribute_list = Selector(site.attribute_list)
    plain_value = Selector(site.plain_value)
    paragraph, anchor = Selector("p"), Selector("a")

    def parse_attributes(page: Element) -> dict[str, str | None]:
        list_element = attribute_list.first(page)
        values = {}
        for item in list_element.children("li") if list_element else ():
            label = paragraph.text(item)
            if label is not None:
                value = anchor.first(item) or plain_value.first(item)
                values[label] = value.text() if value else None
        return values

    return parse_attributes


def _make_ad_parser(site: Site) -> Callable[[Element], dict]:
    listing_id, title, gallery = map(
        Selector, (site.listing_id, site.title, site.gallery)
    )
    description, owner_card, map_link = map(
        Selector, (site.description, site.owner_card, site.map_link)
    )
    anchor, div, heading, image, span = map(Selector, ("a", "div", "h3", "img", "span"))
    parse_attributes = _make_attribute_parser(site)

    def parse_ad(page: Element) -> dict:
        slides = gallery.first(page)
        image_urls = (element.attribute("src") for element in image.all(slides))
        seller = anchor.first(owner_card.first(page))
        return {
            "id": listing_id.text(page),
            "title": title.text(page),
            "images": (
                [url for url in image_urls if url is not None] if slides else None
            ),
            "description": div.text(description.first(page)),
            "owner": heading.text(seller),
            "reviews": span.text(seller),
            "owner_link": seller.attribute("href") if seller else None,
            MAP_LINK: map_link.attribute(page, "href"),
            "attributes": list(parse_attributes(page).items()),
        }

    return parse_ad


def _parse_pages(
    pages: DataFrame, parser: Callable[[Element], object], data_type: DataType
) -> DataFrame:
    """Replace the ``html`` column with a ``found`` column holding the output of ``parser``."""
    arrow_type = to_arrow_type(data_type)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PAGE_BATCH_SIZE):
                chunk = batch.slice(start, _PAGE_BATCH_SIZE)
                parsed = [parser(parse_page(html.as_py())) for html in chunk["html"]]
                yield chunk.drop_columns("html").append_column(
                    "found", pa.array(parsed, arrow_type)
                )

    passthrough_fields = [field for field in pages.schema if field.name != "html"]
    return spread(pages).mapInArrow(
        parse_batches, StructType(passthrough_fields).add("found", data_type)
    )


def extract_cards(search_pages: DataFrame, site: Site = Site()) -> DataFrame:
    """Return one row per ad card of each result page, with its 1-based ``position`` on the page."""
    fetch_columns = ["fetch_id", "crawl_date", "fetched_at"]
    pages = _parse_pages(
        search_pages.select(*fetch_columns, "html"),
        _make_card_parser(site),
        _CARDS_SCHEMA,
    )
    href = col("card.href")
    return pages.select(
        *fetch_columns, posexplode("found").alias("index", "card")
    ).select(
        "fetch_id",
        (col("index") + 1).alias("position"),
        "crawl_date",
        id_from_href(href).alias("id"),
        absolute_url(site.origin, href).alias("link"),
        "card.price",
        "fetched_at",
    )


def extract_ads(detail_pages: DataFrame, site: Site = Site()) -> DataFrame:
    """Return one row per fetched ad page with its fixed fields, images and ``attributes`` map.

    Missing fields are null, so error pages and truncated pages never fail the job.
    """
    fetch_columns = ["fetch_id", "crawl_date", "fetched_at", "link"]
    pages = detail_pages.withColumnRenamed("url", "link").select(*fetch_columns, "html")
    ads = _parse_pages(pages, _make_ad_parser(site), _AD_SCHEMA).select(
        *fetch_columns, "found.*"
    )
    return ads.withColumns(
        {
            "id": first_integer(col("id")),
            "owner_link": absolute_url(site.origin, col("owner_link")),
            **dict(zip(site.coordinate_order, extract_coordinates(col(MAP_LINK)))),
        }
    )


def filter_successful_fetches(pages: DataFrame) -> DataFrame:
    """Keep the fetches that returned HTTP 200."""
    return pages.where(col("status") == HTTP_OK)


def filter_by_crawl_date(
    pages: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Keep the fetches within an inclusive crawl date range. ``None`` leaves that end unbounded."""
    if start_date:
        pages = pages.where(col("crawl_date") >= start_date)
    return pages.where(col("crawl_date") <= end_date) if end_date else pages


def explode_attributes(ads: DataFrame) -> DataFrame:
    """Explode the ``attributes`` map into one row per ad page and label."""
    return ads.select(
        "fetch_id", "crawl_date", explode("attributes").alias("label", "value")
    )


def profile_labels(attributes: DataFrame) -> DataFrame:
    """Return each label's usage statistics, derived column name and a name collision flag."""
    label_stats = (
        attributes.groupBy("label", label_to_name(col("label")).alias("column_name"))
        .agg(
            count("*").alias("pages"),
            count("value").alias("filled"),
            count_distinct("value").alias("distinct_values"),
            F.min("crawl_date").alias("first_seen"),
        )
        .transform(checkpoint)
    )
    collision_flags = label_stats.groupBy("column_name").agg(
        (count("*") > 1).alias("collides")
    )
    return lookup_join(label_stats, collision_flags, ["column_name"])


def join_cards_to_ads(cards: DataFrame, ads: DataFrame) -> DataFrame:
    """Join each card, the only source of the price, to that day's latest fetch of its ad page.

    A card with no matching ad page is kept and uses its result page's fetch time as timestamp.
    """
    join_keys = ["crawl_date", "link"]
    fields = [
        name
        for name in ads.columns
        if name not in (*join_keys, "fetch_id", "fetched_at")
    ]
    # Select the latest fetch from a narrow projection, so the ad texts are shuffled only once.
    latest = ads.groupBy(*join_keys).agg(
        expr("max_by(fetch_id, (fetched_at, fetch_id)) ad_fetch")
    )
    ad_content = ads.selectExpr("fetch_id ad_fetch", "fetched_at timestamp", *fields)
    records = lookup_join(
        lookup_join(cards.drop("id"), latest, join_keys), ad_content, ["ad_fetch"]
    ).withColumns(
        {
            "timestamp": coalesce("timestamp", "fetched_at"),
            "images": list_to_text(col("images")),
        }
    )
    return records.select(
        "fetch_id", "position", "crawl_date", *RECORD_FIELDS, "attributes"
    )


def find_labels(records: DataFrame, max_columns: int = Site.max_labels) -> list[str]:
    """Return the sorted distinct attribute labels. Raises if there are more than ``max_columns``."""
    labels_df = records.select(explode(map_keys("attributes"))).distinct()
    labels = sorted(row[0] for row in labels_df.limit(max_columns + 1).collect())
    if len(labels) > max_columns:
        raise ValueError(
            f"The pages have more than {max_columns} distinct attribute labels."
        )
    return labels


def pivot_attributes(records: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Replace the ``attributes`` map with one column per label, named ``columns[label]``."""
    attributes = col("attributes")
    values = [
        attributes[label].alias(f"_label_{index}")
        for index, label in enumerate(columns)
    ]
    passthrough_columns = [name for name in records.columns if name != "attributes"]
    return records.select(*passthrough_columns, *values).toDF(
        *passthrough_columns, *columns.values()
    )
