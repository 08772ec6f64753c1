"""Stored shop pages: block diagnosis (native) and product-card extraction (``mapInArrow``).

Card extraction needs an HTML parser, which Spark lacks; each page is parsed
inside its task with the standard-library ``html.parser`` into a small
element tree, and the shop's CSS selectors (``tag``, ``.class``,
``[attr='value']`` and descendant chains) are matched on it. Script, style
and comment content never produces elements. Pages are joined to the shop
selector config (one row per shop, so the broadcast is bounded) and stay
distributed: one page is one row, cards come out as rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.text import absolutize_url
from pricelens.session import ship_package

# Words that mark an anti-bot or error page (case ignored).
BLOCK_WORDS = ("akamai", "sorry", "reference id", "captcha", "forbidden", "access denied")
DEFAULT_MARKER = "product-card"
NAME_WORD = "Portátil"

# Elements that are cards for the generic extractor, and the generic card text length.
GENERIC_CARD_CLASSES = ("offerList-item", "sr-resultList__item")
GENERIC_TEXT_CHARS = 160

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_RAW_TEXT = {"script", "style"}


# ------------------------------------------------------------------ native

def _blocked() -> Column:
    """True for a page whose text holds one of the block words."""
    low = F.lower(F.coalesce(F.col("html"), F.lit("")))
    return reduce(Column.__or__, (low.contains(w) for w in BLOCK_WORDS))


def is_usable() -> Column:
    """True for a page that was delivered and is no block page."""
    return (F.col("http_status") == 200) & ~_blocked()


def page_block_flags(pages: DataFrame, marker: str = DEFAULT_MARKER) -> DataFrame:
    """Per page: status, size in characters, marker and name-word presence, block and usable flags."""
    html = F.coalesce(F.col("html"), F.lit(""))
    return pages.select(
        "page_id", "shop", "http_status",
        F.length(html).cast("long").alias("html_chars"),
        html.contains(marker).alias("has_marker"),
        html.contains(NAME_WORD).alias("has_name_word"),
        _blocked().alias("blocked"),
        is_usable().alias("usable"),
    )


# ------------------------------------------------------------- element tree

class _Node:
    __slots__ = ("tag", "attrs", "children", "parent", "classes")

    def __init__(self, tag: str, attrs: dict[str, str], parent: "_Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent
        self.classes = set((attrs.get("class") or "").split())


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", {}, None)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in _VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = _Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_html(html: str | None) -> _Node:
    b = _TreeBuilder()
    b.feed(html or "")
    b.close()
    return b.root


def iter_elements(node: _Node) -> Iterator[_Node]:
    """Descendant elements in document order."""
    todo = list(reversed([c for c in node.children if isinstance(c, _Node)]))
    while todo:
        n = todo.pop()
        yield n
        todo.extend(reversed([c for c in n.children if isinstance(c, _Node)]))


def text_nodes(node: _Node) -> list[str]:
    """Text nodes under an element in document order, script and style content excluded."""
    out: list[str] = []
    todo: list = [node]
    while todo:
        n = todo.pop()
        if isinstance(n, str):
            out.append(n)
        elif n.tag not in _RAW_TEXT:
            todo.extend(reversed(n.children))
    return out


def element_text(node: _Node | None) -> str | None:
    """Text nodes joined, stripped; None when there is no element."""
    if node is None:
        return None
    return "".join(text_nodes(node)).strip()


# ---------------------------------------------------------------- selectors

_COMPOUND = re.compile(r"""^([a-zA-Z][a-zA-Z0-9-]*|\*)?((?:\.[\w-]+|\[[^\]]+\])*)$""")
_PART = re.compile(r"""\.([\w-]+)|\[\s*([\w:-]+)\s*(?:=\s*(?:'([^']*)'|"([^"]*)"|([^\]\s]*)))?\s*\]""")


class Selector:
    """A descendant chain of compound selectors: tag, .class, [attr] and [attr='value']."""

    def __init__(self, text: str):
        self.text = text
        self.steps = []
        for part in _split_compounds(text.strip()):
            m = _COMPOUND.match(part)
            if not m:
                raise ValueError(f"unsupported selector {text!r}")
            tag = m.group(1) if m.group(1) not in (None, "*") else None
            classes, attrs = [], []
            for pm in _PART.finditer(m.group(2) or ""):
                if pm.group(1):
                    classes.append(pm.group(1))
                else:
                    val = next((g for g in pm.group(3, 4, 5) if g is not None), None)
                    attrs.append((pm.group(2), val))
            self.steps.append((tag, classes, attrs))

    @staticmethod
    def _match_one(node: _Node, step) -> bool:
        tag, classes, attrs = step
        if tag is not None and node.tag != tag.lower():
            return False
        if any(c not in node.classes for c in classes):
            return False
        for name, val in attrs:
            if name not in node.attrs:
                return False
            if val is not None and node.attrs[name] != val:
                return False
        return True

    def matches(self, node: _Node) -> bool:
        if not self._match_one(node, self.steps[-1]):
            return False
        anc = node.parent
        for step in reversed(self.steps[:-1]):
            while anc is not None and anc.tag != "#root" and not self._match_one(anc, step):
                anc = anc.parent
            if anc is None or anc.tag == "#root":
                return False
            anc = anc.parent
        return True

    def select(self, scope: _Node) -> list[_Node]:
        return [n for n in iter_elements(scope) if self.matches(n)]

    def select_one(self, scope: _Node) -> _Node | None:
        for n in iter_elements(scope):
            if self.matches(n):
                return n
        return None


def _split_compounds(text: str) -> list[str]:
    parts, cur, depth, quote = [], "", 0, None
    for ch in text:
        if quote:
            cur += ch
            if ch == quote:
                quote = None
        elif ch in "'\"":
            quote = ch
            cur += ch
        elif ch == "[":
            depth += 1
            cur += ch
        elif ch == "]":
            depth -= 1
            cur += ch
        elif ch.isspace() and depth == 0:
            if cur:
                parts.append(cur)
            cur = ""
        else:
            cur += ch
    if cur:
        parts.append(cur)
    return parts


_SELECTOR_CACHE: dict[str, Selector] = {}


def selector(text: str | None) -> Selector | None:
    if text is None:
        return None
    sel = _SELECTOR_CACHE.get(text)
    if sel is None:
        sel = _SELECTOR_CACHE[text] = Selector(text)
    return sel


def _is_blocked(html: str | None) -> bool:
    low = (html or "").lower()
    return any(w in low for w in BLOCK_WORDS)


# --------------------------------------------------------------- extraction

def _text_at(card: _Node, sel_text) -> str | None:
    sel = selector(sel_text)
    return element_text(sel.select_one(card)) if sel else None


def extract_cards(html: str, cfg: dict) -> list[dict]:
    """Cards of one page under one shop's selectors, in page order, first ``max_cards``."""
    root = parse_html(html)
    cards = selector(cfg["card_sel"]).select(root)[: int(cfg["max_cards"])]
    out = []
    for pos, card in enumerate(cards):
        name = _text_at(card, cfg["name_sel"]) or None
        if cfg.get("price_sel") is not None:
            price = _text_at(card, cfg["price_sel"])
        else:
            whole = _text_at(card, cfg.get("price_whole_sel"))
            if not whole:
                price = None
            else:
                frac = _text_at(card, cfg.get("price_fraction_sel"))
                price = re.sub(r"[.€\s]", "", whole) + "." + (frac if frac is not None else "00")
        old = _text_at(card, cfg.get("old_price_sel"))
        rating = None
        rsel = selector(cfg.get("rating_sel"))
        if rsel is not None:
            node = rsel.select_one(card)
            if node is not None:
                rating = node.attrs["aria-label"] if "aria-label" in node.attrs else element_text(node)
        link = None
        lsel = selector(cfg.get("link_sel"))
        if lsel is not None:
            node = lsel.select_one(card)
            if node is not None:
                link = node.attrs.get("href")
        out.append({"pos": pos, "nombre": name, "precio_actual": price, "precio_original": old, "valoracion": rating, "enlace_raw": link})
    return out


_CARD_SCHEMA = (
    "page_id long, pos int, nombre string, precio_actual string, precio_original string, valoracion string, "
    "enlace_raw string, plataforma string, base_url string, require_price boolean"
)


# Pages that are parsed before their rows are handed on, so that a task holds few of them beside its input.
PAGES_AT_ONCE = 32
_ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_()}


def _page_by_page(rows_of: Callable[[dict], Iterable[dict]], columns: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``mapInArrow`` function: the rows, of ``columns``, that ``rows_of`` finds on each page."""
    schema = pa.schema([(name, _ARROW_TYPES[kind]) for name, kind in (c.split() for c in columns.split(","))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_AT_ONCE):
                pages = batch.slice(start, PAGES_AT_ONCE).to_pylist()
                yield pa.RecordBatch.from_pylist([row for page in pages for row in rows_of(page)], schema)

    return run


def _shop_cards(page: dict) -> Iterator[dict]:
    for card in extract_cards(page["html"], page):
        yield card | {"page_id": page["page_id"], "plataforma": page["shop"], "base_url": page["base_url"], "require_price": bool(page["require_price"])}


def _usable(pages: DataFrame) -> DataFrame:
    return pages.filter((F.col("http_status") == 200) & ~_blocked())


def page_cards(pages: DataFrame, selectors: DataFrame) -> DataFrame:
    """Product cards of usable pages under each shop's selectors (first ``max_cards`` per page).

    Cards without a name, or without a price where the shop requires one,
    are dropped; links are made absolute against the shop's base address.
    """
    ship_package(pages.sparkSession)
    # One selector row per shop: a bounded broadcast.
    joined = _usable(pages).join(F.broadcast(selectors), "shop")
    raw = joined.mapInArrow(_page_by_page(_shop_cards, _CARD_SCHEMA), _CARD_SCHEMA)
    kept = raw.filter(F.col("nombre").isNotNull() & (~F.col("require_price") | F.col("precio_actual").isNotNull()))
    return kept.select(
        "page_id", "pos", "nombre", "precio_actual", "precio_original", "valoracion",
        absolutize_url("enlace_raw", "base_url").alias("enlace"), "plataforma",
    )


_COUNT_SCHEMA = "page_id long, shop string, cards_found int, cards_kept int"


def _card_count(page: dict) -> list[dict]:
    found = 0 if _is_blocked(page["html"]) or not page["html"] else len(selector(page["card_sel"]).select(parse_html(page["html"])))
    return [{"page_id": page["page_id"], "shop": page["shop"], "cards_found": found, "cards_kept": min(found, int(page["max_cards"]))}]


def page_card_counts(pages: DataFrame, selectors: DataFrame) -> DataFrame:
    """Per page of a configured shop: cards the card selector finds, and how many the limit keeps."""
    ship_package(pages.sparkSession)
    joined = pages.join(F.broadcast(selectors.select("shop", "card_sel", "max_cards")), "shop")
    return joined.select("page_id", "shop", "html", "card_sel", "max_cards").mapInArrow(_page_by_page(_card_count, _COUNT_SCHEMA), _COUNT_SCHEMA)


def _is_generic_card(n: _Node) -> bool:
    return n.tag == "article" or any(c in n.classes for c in GENERIC_CARD_CLASSES)


def _generic_text(n: _Node) -> str:
    return " ".join(t.strip() for t in text_nodes(n) if t.strip())


def extract_generic_cards(html: str) -> list[dict]:
    """Generic cards: article / offer-list elements, their text cut to 160, first price-like node."""
    root = parse_html(html)
    out = []
    for pos, card in enumerate(n for n in iter_elements(root) if _is_generic_card(n)):
        name = _generic_text(card)[:GENERIC_TEXT_CHARS]
        price_node = next(
            (d for d in iter_elements(card) if "price" in d.attrs.get("class", "") or "price" in d.attrs.get("data-testid", "")),
            None,
        )
        price = _generic_text(price_node) if price_node is not None else None
        if name and price:
            out.append({"pos": pos, "nombre": name, "precio_actual": price})
    return out


_GENERIC_SCHEMA = "page_id long, pos int, nombre string, precio_actual string, plataforma string"


def _generic_cards(page: dict) -> Iterator[dict]:
    for card in extract_generic_cards(page["html"]):
        yield card | {"page_id": page["page_id"], "plataforma": page["shop"]}


def page_cards_generic(pages: DataFrame) -> DataFrame:
    """Generic cards of usable pages: text cut to 160 characters and the first price-like node."""
    ship_package(pages.sparkSession)
    return _usable(pages).select("page_id", "shop", "html").mapInArrow(_page_by_page(_generic_cards, _GENERIC_SCHEMA), _GENERIC_SCHEMA)


PAGE_BLOCK_FLAGS_SQL = """
SELECT page_id, shop, http_status, CAST(length(coalesce(html, '')) AS BIGINT) AS html_chars,
       contains(coalesce(html, ''), 'product-card') AS has_marker,
       contains(coalesce(html, ''), 'Portátil') AS has_name_word,
       (contains(lower(coalesce(html, '')), 'akamai') OR contains(lower(coalesce(html, '')), 'sorry')
        OR contains(lower(coalesce(html, '')), 'reference id') OR contains(lower(coalesce(html, '')), 'captcha')
        OR contains(lower(coalesce(html, '')), 'forbidden') OR contains(lower(coalesce(html, '')), 'access denied')) AS blocked,
       http_status = 200 AND NOT (contains(lower(coalesce(html, '')), 'akamai') OR contains(lower(coalesce(html, '')), 'sorry')
        OR contains(lower(coalesce(html, '')), 'reference id') OR contains(lower(coalesce(html, '')), 'captcha')
        OR contains(lower(coalesce(html, '')), 'forbidden') OR contains(lower(coalesce(html, '')), 'access denied')) AS usable
FROM listing_page"""
