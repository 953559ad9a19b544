"""Builders for synthetic listing pages, and a regex-based reference parser for stored pages.

The parser handles only the site's standard markup and shares no code with the library.
"""

import html
import re
from datetime import date, datetime

from housemill.schemas import DETAIL_PAGES, LABELS, MAP_LINK, SEARCH_PAGES, column_name
from tests.support import read_table_rows

ORIGIN = "https://listings.example.com"

_CARD = re.compile(r"<a (?=[^>]*href)[^>]*\bpost(?:ListItemData|Item)\b.*?</a>", re.S)


def make_fetch(fetch_id, url, markup, **overrides):
    return {
        "fetch_id": fetch_id,
        "crawl_date": date(2025, 3, 1),
        "url": url,
        "status": 200,
        "html": markup,
        "fetched_at": datetime(2025, 3, 1, 6),
        **overrides,
    }


def render_card(href, price):
    return (
        f'<a class="postItem" href="{href}"><div class="priceColor">{price}</div></a>'
    )


def render_search_page(*cards):
    return f'<div id="serpMainContent">{"".join(cards)}</div>'


def render_ad_page(listing_id, title, attributes=()):
    items = "".join(
        f"<li><p>{html.escape(label)}</p><a>{html.escape(value)}</a></li>"
        for label, value in dict(attributes).items()
    )
    return f"""<div class="flexSpaceBetween borderBottom">Ad no. {listing_id}</div>
        <h1 class="postViewTitle">{html.escape(title)}</h1><ul class="flexWrap mt-8">{items}</ul>
        <a class="map_google" href="https://maps.example.com/?query=31.5,35.5">Map</a>
        <section id="PostViewOwnerCard"><a href="/en/mid/1"><h3>Seller</h3></a></section>"""


def _strip_comments_and_scripts(page):
    return re.sub(
        r"<!--.*?-->|<script>.*?</script>", "", page["html"] or "", flags=re.S
    )


def _find(pattern, markup):
    match = re.search(pattern, markup or "", flags=re.S | re.I)
    return match and match.group(1)


def _extract_text(pattern, markup):
    fragment = _find(pattern, markup)
    return fragment and html.unescape(re.sub("<[^>]*>", "", fragment))


def read_cards(folder):
    cards = []
    for page in read_table_rows(folder, SEARCH_PAGES):
        results = (
            _find(
                r'id="serpMainContent">(.*?)class="pager"',
                _strip_comments_and_scripts(page),
            )
            or ""
        )
        for position, anchor in enumerate(_CARD.findall(results), 1):
            href = _extract_text('href="(.*?)"', anchor)
            price = _extract_text('class="priceColor[^>]*>(.*?)</div>', anchor)
            fields = {
                "position": position,
                "id": href[11:20],
                "link": ORIGIN + href,
                "price": price,
            }
            cards.append(page | fields)
    return cards


def read_ad(page):
    markup = _strip_comments_and_scripts(page)
    listing_id = _find("([0-9]+)", _extract_text('borderBottom">(.*?)</div>', markup))
    gallery = _find(
        r'image-gallery-slides">((?:<div[^>]*>|<img[^>]*>|</div>(?=<))*)', markup
    )
    seller = _find('PostViewOwnerCard">(.*?)</a>', markup)
    map_link = _extract_text('map_google block" href="(.*?)"', markup)
    coordinates = [
        float(token) for token in re.findall(r"-?[0-9]+\.[0-9]+", map_link or "")
    ]
    lat, long = coordinates[:2] if len(coordinates) > 1 else (None, None)
    attributes = {}
    for item in re.findall(
        "<li>.*?</li>", _find('mt-8">(.*?)</ul>', markup) or "", re.S
    ):
        value = _extract_text('(?:<a |<p class="width-75)[^>]*>(.*?)</[ap]>', item)
        attributes[_extract_text("<p>(.*?)</p>", item)] = value
    return page | {
        "link": page["url"],
        "id": listing_id and int(listing_id),
        "title": _extract_text("postViewTitle[^>]*>(.*?)</h1>", markup),
        "images": (
            None
            if gallery is None
            else re.findall('src="(.*?)"', html.unescape(gallery))
        ),
        "description": _extract_text(
            'postViewDescription">.*?<div>(.*?)</div>', markup
        ),
        "owner": _extract_text("<h3>(.*?)</h3>", seller),
        "reviews": _extract_text("<span>(.*?)</span>", seller),
        "owner_link": seller and ORIGIN + _extract_text('href="(.*?)"', seller),
        MAP_LINK: map_link,
        "lat": lat,
        "long": long,
        "attributes": attributes,
    }


def read_records(folder):
    """Return the expected staging records by joining each stored card to its ad page."""
    fetches = read_table_rows(folder, DETAIL_PAGES)
    fetches.sort(key=lambda page: (page["fetched_at"], page["fetch_id"]))
    latest = {(p["crawl_date"], p["url"]): p for p in fetches if p["status"] == 200}
    records = []
    for card in read_cards(folder):
        ad = read_ad(
            latest.get((card["crawl_date"], card["link"]), card | {"html": None})
        )
        images = ad["images"]
        record = {
            **ad,
            **{name: card[name] for name in ("fetch_id", "position", "link", "price")},
            **{column_name(label): ad["attributes"].get(label) for label in LABELS},
            "timestamp": ad["fetched_at"],
            "images": (
                None
                if images is None
                else "[" + ", ".join(f"'{s}'" for s in images) + "]"
            ),
        }
        records.append(
            {name: None if value == "" else value for name, value in record.items()}
        )
    return records
