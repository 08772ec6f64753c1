"""Stored-page operators on hand-made pages (made up for the tests)."""

import datetime as dt

import pyarrow as pa

from pricelens.sources.pages import PAGES_AT_ONCE, Selector, _page_by_page, extract_cards, extract_generic_cards, page_block_flags, page_card_counts, page_cards, parse_html

# Made-up shop page: split price nodes, a sponsored price outside the cards,
# a script containing card-like markup, a comment and entities.
SPLIT_PAGE = """<html><body>
<div class="sponsored"><span class="a-price-whole">9,</span></div>
<script>var s = '<div data-component-type="s-search-result"><h2><a href="/x"><span class="a-text-normal">ghost</span></a></h2></div></p>';</script>
<!-- <div data-component-type="s-search-result">commented</div> -->
<div data-component-type="s-search-result" class="s-result-item"><h2><a class="a-link-normal" href="/p/1"><span class="a-text-normal">Portátil A 15,6&quot; 16GB</span></a></h2>
<span class="a-price"><span class="a-price-whole">1.013,</span><span class="a-price-fraction">08</span></span>
<span class="a-price a-text-price"><span class="a-offscreen">1.200,00 €</span></span><span class="rating" aria-label="4.1 de 5">★</span></div>
<div data-component-type="s-search-result"><h2><a href="https://shop.example/p/2"><span class="a-text-normal">Portátil B</span></a></h2>
<span class="a-price-whole">899</span></div>
<div data-component-type="s-search-result"><h2><a href="p/3"><span class="a-text-normal">Portátil C sin precio</span></a></h2></div>
<div data-component-type="s-search-result"><h2><span class="a-text-normal">  </span></h2><span class="a-price-whole">5</span></div>
</body></html>"""

SPLIT_CFG = {
    "shop": "Amazon", "base_url": "https://shop.example/", "card_sel": "div[data-component-type='s-search-result']",
    "name_sel": "h2 span.a-text-normal", "price_whole_sel": "span.a-price-whole", "price_fraction_sel": "span.a-price-fraction",
    "price_sel": None, "old_price_sel": "span.a-text-price span.a-offscreen", "rating_sel": "span.rating", "link_sel": "h2 a",
    "max_cards": 3, "require_price": True,
}


def test_selector_parsing_and_matching():
    root = parse_html('<div class="a b"><p data-test="t">x</p><span class="b">y</span></div>')
    assert [n.tag for n in Selector("div.b span").select(root)] == ["span"]
    assert [n.tag for n in Selector("p[data-test='t']").select(root)] == ["p"]
    assert Selector("div.c").select(root) == []


def test_cards_split_prices_and_limits():
    cards = extract_cards(SPLIT_PAGE, SPLIT_CFG)
    assert [c["pos"] for c in cards] == [0, 1, 2]
    first, second, third = cards
    assert first["nombre"] == 'Portátil A 15,6" 16GB'
    assert first["precio_actual"] == "1013,.08"
    assert first["precio_original"] == "1.200,00 €"
    assert first["valoracion"] == "4.1 de 5"
    assert second["precio_actual"] == "899.00"
    assert third["precio_actual"] is None


def test_empty_whole_price_is_no_price():
    page = SPLIT_PAGE.replace('<span class="a-price-whole">899</span>', '<span class="a-price-whole"> </span>')
    assert extract_cards(page, SPLIT_CFG)[1]["precio_actual"] is None


def test_page_cards_job_drops_and_absolutizes(spark):
    pages = spark.createDataFrame(
        [(1, "Amazon", "u", dt.datetime(2026, 5, 1, 9, 0), 200, SPLIT_PAGE),
         (2, "Amazon", "u", dt.datetime(2026, 5, 1, 9, 0), 200, "<html>Sorry, captcha</html>"),
         (3, "Amazon", "u", dt.datetime(2026, 5, 1, 9, 0), 503, SPLIT_PAGE)],
        "page_id long, shop string, url string, fetched_at timestamp, http_status int, html string",
    )
    cfg = spark.createDataFrame([SPLIT_CFG], schema=(
        "shop string, base_url string, card_sel string, name_sel string, price_whole_sel string, price_fraction_sel string, "
        "price_sel string, old_price_sel string, rating_sel string, link_sel string, max_cards int, require_price boolean"
    ))
    out = page_cards(pages, cfg).orderBy("pos").collect()
    assert [(r.page_id, r.pos) for r in out] == [(1, 0), (1, 1)]
    assert [r.enlace for r in out] == ["https://shop.example/p/1", "https://shop.example/p/2"]
    counts = {r.page_id: (r.cards_found, r.cards_kept) for r in page_card_counts(pages, cfg).collect()}
    assert counts == {1: (4, 3), 2: (0, 0), 3: (4, 3)}
    flags = {r.page_id: (r.blocked, r.usable) for r in page_block_flags(pages).collect()}
    assert flags == {1: (False, True), 2: (True, False), 3: (False, False)}


def test_generic_cards():
    # Made-up page with generic cards.
    html = """<main><article><h3>Portátil X</h3><script>p()</script><span class="price-now"> 699,00 € </span></article>
    <li class="offerList-item"><b>Sin precio</b></li>
    <div class="sr-resultList__item"><p>Portátil &amp; Y</p><em data-testid="product-price">1.099 €</em></div></main>"""
    cards = extract_generic_cards(html)
    assert cards == [
        {"pos": 0, "nombre": "Portátil X 699,00 €", "precio_actual": "699,00 €"},
        {"pos": 2, "nombre": "Portátil & Y 1.099 €", "precio_actual": "1.099 €"},
    ]


def test_pages_are_handed_on_in_small_parts():
    # Made-up pages, more than are parsed at once.
    pages = pa.RecordBatch.from_pydict({"page_id": range(3 * PAGES_AT_ONCE + 1)})
    parts = [*_page_by_page(lambda page: [page, page], "page_id long")(iter([pages]))]
    assert [p.num_rows for p in parts] == [2 * PAGES_AT_ONCE] * 3 + [2]
