"""Tests for page extraction. All HTML in this file is synthetic, some deliberately malformed."""

import html
import re
import time
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from html.parser import HTMLParser

import pytest
from hypothesis import given
from hypothesis import strategies as st

from housemill.operators import crawl, pages
from housemill.operators.markup import Selector, parse_page
from housemill.plans import scraping
from housemill.schemas import DETAIL_PAGES, MAP_LINK, SEARCH_PAGES
from tests.site import (
    ORIGIN,
    render_ad_page,
    render_card,
    make_fetch,
    read_ad,
    read_cards,
    render_search_page,
)
from tests.support import (
    assert_same_rows,
    make_df,
    select_fields,
    collect_rows,
    read_table_rows,
)


def collect_cards(spark, markup, site=pages.Site()):
    cards_df = pages.extract_cards(
        make_df(spark, SEARCH_PAGES, [make_fetch(1, "search", markup)]), site
    )
    return [
        tuple(row)
        for row in cards_df.select("position", "id", "link", "price").collect()
    ]


def collect_ad(spark, markup, site=pages.Site()):
    return pages.extract_ads(
        make_df(spark, DETAIL_PAGES, [make_fetch(1, "ad", markup)]), site
    ).first()


@given(
    st.lists(
        st.sampled_from([*"<>/=\"'&#;![-x ", "div", "li", "p", "script", "9" * 5_000])
    )
)
def test_parser_does_not_raise_on_arbitrary_markup(fragments):
    parse_page("".join(fragments)).text()


@given(st.text(st.characters(exclude_categories=("Cs",))))
def test_escaped_text_round_trips(text):
    assert Selector("p").text(parse_page(f"<p>{html.escape(text)}</p>")) == text


TAG_STRATEGY = st.sampled_from(["div", "DIV", "span", "a"])
ATTRIBUTES_STRATEGY = st.sampled_from(
    ["", " class=x", " CLASS='y x'", ' id="a>b" class="x"', " class=xy"]
)
MARKUP_STRATEGY = st.recursive(
    st.sampled_from(
        ["t", "1 < 2", "&amp;", "<br>", "<!--<div class=x>-->", "<style><a></style>"]
    ),
    lambda children: st.builds(
        "<{0}{1}>{2}</{0}>".format,
        TAG_STRATEGY,
        ATTRIBUTES_STRATEGY,
        st.lists(children).map("".join),
    ),
)


class ReferenceTextExtractor(HTMLParser):
    """Extract the text of each ``div.x`` in well-formed HTML using the standard library parser."""

    def __init__(self, markup):
        super().__init__()
        self.texts, self.opened = [], []
        self.feed(markup)
        self.close()

    def handle_starttag(self, tag, attrs):
        fragments = []
        if tag == "div" and "x" in dict(attrs).get("class", "").split():
            self.texts.append(fragments)
        if tag != "br":
            self.opened.append(fragments)

    def handle_endtag(self, tag):
        self.opened.pop()

    def handle_data(self, data):
        for fragments in () if self.cdata_elem else self.opened:
            fragments.append(data)


@given(MARKUP_STRATEGY)
def test_selected_elements_match_stdlib_parser(markup):
    actual = [element.text() for element in Selector("div.x").all(parse_page(markup))]
    assert actual == [
        "".join(fragments) for fragments in ReferenceTextExtractor(markup).texts
    ]


def test_end_tag_closes_unclosed_descendants():
    page = parse_page("<section><div>one</b> two</section>three")
    assert Selector("div").text(page) == "one two"


def test_very_deep_nesting():
    assert Selector("b").text(parse_page("<div>" * 5_000 + "<b>deep</b>")) == "deep"


def test_extracts_cards_only_from_first_container(spark):
    decoy = render_card("/decoy", "1")
    markup = f"""{decoy}<SECTION ID=serpMainContent><!-- {decoy} --><script>{decoy}</script>
        <a class="postItemAd" href="/ad"></a><a class="postitem" href="/case"></a>
        <a class="postItem"><div class="priceColor">no href</div></a>
        <div><A CLASS='x postItem' href="/en/search/123456789/a?b=1&amp;c=2">
            <div class="priceColor"> 5&nbsp;<b>QRD</b></div><div class="priceColor">6</div>
        </A></div>
        <a class="postListItemData" href="/en"></a></SECTION>{decoy}
        <div id="serpMainContent">{decoy}</div>"""
    assert collect_cards(spark, markup) == [
        (1, "123456789", f"{ORIGIN}/en/search/123456789/a?b=1&c=2", " 5\xa0QRD"),
        (2, "", f"{ORIGIN}/en", None),
    ]


@pytest.mark.parametrize(
    "markup", [None, "", "<h1>403</h1>", render_card("/outside", "1")]
)
def test_pages_without_results_yield_no_cards_and_empty_ads(spark, markup):
    assert collect_cards(spark, markup) == []
    ad = collect_ad(spark, markup)
    assert (ad.id, ad.title, ad.images, ad.owner_link, ad.lat) == (None,) * 5
    assert ad.attributes == {}


def test_site_layout_is_configurable(spark):
    site = pages.Site(
        origin="https://other.example",
        card_classes=("tile",),
        title="h2#name",
        coordinate_order=("long", "lat"),
    )
    markup = render_search_page(
        '<a class="tile" href="/1"></a>', render_card("/2", "1")
    )
    assert collect_cards(spark, markup, site) == [
        (1, "", "https://other.example/1", None)
    ]
    ad = collect_ad(
        spark, '<h2 id=name>Hut</h2><a class=map_google href="?q=1.5,2.5">', site
    )
    assert (ad.title, ad.long, ad.lat) == ("Hut", 1.5, 2.5)


def test_truncated_ad_keeps_available_fields(spark):
    ad = collect_ad(
        spark,
        """<div class="image-gallery-slides"><img class=lazy></div>
        <a class=map_google href="?q=31.5"></a>
        <section id=postViewDescription><div>One<br> two<!-- no --><script>no</script> thr""",
    )
    assert (ad.images, ad.description, ad.lat, ad.long) == (
        [],
        "One two thr",
        None,
        None,
    )


def test_each_attribute_falls_back_independently(spark):
    markup = """<ul class="flexWrap"><li><p>Menu</p><a>no</a></li></ul><ul class="mt-8 flexWrap">
        <li><p>City</p><a>Old</a></li><li><p>Nearby</p><p class="width-75">Gym</p></li>
        <li><hr></li><li><p>Floor<p class="width-75">Top<li><p>city </p><a></a></li>
        <li><p>City</p></li><div><li><p>Nested</p><a>no</a></li></div></ul>"""
    expected = {"City": None, "Nearby": "Gym", "Floor": "Top", "city ": ""}
    assert collect_ad(spark, markup).attributes == expected


def test_card_joins_latest_successful_fetch_of_same_crawl_date(spark):
    latest_fetched_at = datetime(2025, 3, 1, 23)
    next_day = date(2025, 3, 2)
    search_fetches = [
        make_fetch(
            1,
            "search",
            render_search_page(
                render_card("/a", "1"), render_card("/b", "2"), render_card("/a", "3")
            ),
        )
    ]
    detail_fetches = [
        make_fetch(9, f"{ORIGIN}/a", render_ad_page(1, "early")),
        make_fetch(
            2,
            f"{ORIGIN}/a",
            render_ad_page(1, "lower id"),
            fetched_at=latest_fetched_at,
        ),
        make_fetch(
            3, f"{ORIGIN}/a", render_ad_page(1, "wanted"), fetched_at=latest_fetched_at
        ),
        make_fetch(
            4,
            f"{ORIGIN}/a",
            render_ad_page(1, "blocked"),
            fetched_at=latest_fetched_at,
            status=403,
        ),
        make_fetch(
            5, f"{ORIGIN}/b", render_ad_page(2, "other day"), crawl_date=next_day
        ),
    ]
    joined_df = pages.join_cards_to_ads(
        pages.extract_cards(make_df(spark, SEARCH_PAGES, search_fetches)),
        pages.extract_ads(
            pages.filter_successful_fetches(
                make_df(spark, DETAIL_PAGES, detail_fetches)
            )
        ),
    )
    assert sorted(joined_df.select("price", "title", "timestamp").collect()) == [
        ("1", "wanted", latest_fetched_at),
        ("2", None, search_fetches[0]["fetched_at"]),
        ("3", "wanted", latest_fetched_at),
    ]


def test_find_labels_raises_above_max_columns(spark):
    ads_df = spark.range(5).selectExpr("map(string(id), 'x') attributes")
    assert pages.find_labels(ads_df, max_columns=5) == list("01234")
    with pytest.raises(ValueError, match="more than 4"):
        pages.find_labels(ads_df, max_columns=4)


def test_search_page_plan_ignores_pages_beyond_limit(spark):
    fetches = [
        make_fetch(1, "s&page=2", "x"),
        make_fetch(2, "s&page=2", None),
        make_fetch(3, "s&page=9", "x"),
    ]
    plan_df = crawl.search_page_plan(make_df(spark, SEARCH_PAGES, fetches), pages=2)
    assert sorted(plan_df.select("url", "attempts", "done").collect()) == [
        ("s&page=1", 0, False),
        ("s&page=2", 2, True),
    ]


def test_stored_cards_match_regex_reference(spark, rough_dir, tmp_path):
    actual_df = scraping.extract_search_links(spark, rough_dir, output=str(tmp_path))
    assert_same_rows(
        actual_df, select_fields(read_cards(rough_dir), *actual_df.columns)
    )
    headers = {path.read_text().split("\n")[0] for path in tmp_path.glob("links/*.csv")}
    assert {re.sub('"', "", header) for header in headers} == {"id,link,price"}


def test_stored_ads_match_regex_reference(spark, rough_dir):
    ads = [read_ad(page) for page in read_table_rows(rough_dir, DETAIL_PAGES)]
    actual_df = scraping.extract_listing_pages(spark, rough_dir)
    assert_same_rows(actual_df, select_fields(ads, *actual_df.columns))
    assert any(ad[MAP_LINK] for ad in ads)
    attributes = [
        {"fetch_id": ad["fetch_id"], "label": label, "value": value}
        for ad in ads
        for label, value in ad["attributes"].items()
    ]
    assert_same_rows(scraping.extract_listing_attributes(spark, rough_dir), attributes)


def test_label_profile_matches_brute_force(spark, rough_dir):
    occurrences_by_label = defaultdict(list)
    for ad in map(read_ad, read_table_rows(rough_dir, DETAIL_PAGES)):
        for label, value in ad["attributes"].items():
            occurrences_by_label[label].append((ad["crawl_date"], value))
    column_names = {
        label: label.lower().replace(" ", "_").replace("?", "")
        for label in occurrences_by_label
    }
    expected = [
        {
            "label": label,
            "column_name": column_names[label],
            "pages": len(occurrences),
            "filled": sum(value is not None for _, value in occurrences),
            "distinct_values": len({value for _, value in occurrences} - {None}),
            "first_seen": min(day for day, _ in occurrences),
            "collides": list(column_names.values()).count(column_names[label]) > 1,
        }
        for label, occurrences in occurrences_by_label.items()
    ]
    assert_same_rows(scraping.profile_attribute_labels(spark, rough_dir), expected)


def test_pending_fetches_match_brute_force(spark, rough_dir):
    attempts_by_key = defaultdict(list)
    for page in read_table_rows(rough_dir, DETAIL_PAGES):
        attempt = (page["fetched_at"], page["fetch_id"], page["status"])
        attempts_by_key[page["crawl_date"], page["url"]].append(attempt)
    expected = []
    card_counts = Counter(
        (card["crawl_date"], card["link"]) for card in read_cards(rough_dir)
    )
    for (day, link), card_count in card_counts.items():
        attempts = attempts_by_key[day, link]
        last_fetched_at, _, status = max(attempts, default=(None, None, None))
        if all(attempt[2] != 200 for attempt in attempts):
            retry_at = last_fetched_at + timedelta(hours=1) if status == 403 else None
            expected.append((day, link, card_count, len(attempts), status, retry_at))
    actual = collect_rows(scraping.pending_detail_fetches(spark, rough_dir))
    assert expected and sorted(tuple(row.values()) for row in actual) == sorted(
        expected
    )


@pytest.mark.parametrize("broken", ["<b></i>", "<b><li>", "<ul><b></li>"])
def test_megabyte_of_unmatched_tags_parses_in_linear_time(broken):
    markup = "<b>" * 100_000 + broken * (700_000 // len(broken)) + "<h1>found</h1>"
    start_time = time.process_time()
    assert Selector("h1").text(parse_page(markup)) == "found"
    assert time.process_time() - start_time < 5
