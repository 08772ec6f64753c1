"""Ready-to-run jobs over a data folder.

Each function takes a ``SparkSession`` and the folder holding the listing
tables (``listing_raw``, ``listing_page``, ``shop_selector``, ``market_ref``,
``file_inventory`` as parquet) and returns a lazy DataFrame. They compose the
operators of ``pricelens.operators`` and ``pricelens.sources``; nothing is
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions import prices as P
from pricelens.functions import text as T
from pricelens.functions.dates import parse_scrape_time
from pricelens.operators import analytics as A
from pricelens.operators import blocking as B
from pricelens.operators import comparisons as CO
from pricelens.operators import forecast as FC
from pricelens.operators import stats as ST
from pricelens.operators.clean import CLEAN_LISTINGS_SQL as _CLEAN_SQL
from pricelens.operators.clean import PARSED_LISTINGS_SQL as _PARSED_SQL
from pricelens.operators.clean import clean_listings, dedup_raw, sql_is_laptop, sql_strip
from pricelens.operators.clean import etl_audit as _etl_audit
from pricelens.functions import similarity as SIM
from pricelens.operators import matching as M
from pricelens.operators import price_checks as PC
from pricelens.operators import resolution as R
from pricelens.operators import scrape_health as SH
from pricelens.session import work_dir
from pricelens.sources import external as X
from pricelens.sources import pages as PG
from pricelens.sources.snapshots import read_snapshots
from pricelens.sources.tables import FILE_INVENTORY, LISTING_PAGE, MARKET_REF, RAW_COLUMNS, SHOP_SELECTOR, read_listing_raw, read_table

# Example selections used by the ready-made facet filter job.
FACET_PLATFORMS = ("Amazon", "PcComponentes")
FACET_BRANDS = ("HP", "Lenovo", "ASUS")
FACET_RAMS = (8, 16)


# ------------------------------------------------------------------ inputs

def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_listing_raw(spark, data_dir)


def clean_rows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Clean, typed, de-duplicated laptop listings (only ``columns`` plus row_id and key, when given)."""
    return clean_listings(raw_rows(spark, data_dir), columns=columns or None)


# Columns the price analytics read from the clean rows.
_PRICE_COLS = ("plataforma", "precio_actual_num", "descuento_pct", "fecha_extraccion")


# ------------------------------------------------------------ per-row rules

def parse_price_eu(spark, data_dir):
    r = raw_rows(spark, data_dir)
    return r.select(
        "row_id", "precio_actual", "precio_original",
        P.parse_price_eu("precio_actual").alias("precio_actual_num"),
        P.parse_price_eu("precio_original").alias("precio_original_num"),
    )


def discount_pct(spark, data_dir):
    p = parse_price_eu(spark, data_dir)
    return p.select("row_id", "precio_actual_num", "precio_original_num", P.discount_pct("precio_actual_num", "precio_original_num").alias("descuento_pct"))


def normalize_platform(spark, data_dir):
    return raw_rows(spark, data_dir).select("row_id", F.col("plataforma").alias("plataforma_raw"), T.normalize_platform("plataforma").alias("plataforma"))


def safe_text(spark, data_dir):
    return raw_rows(spark, data_dir).select("row_id", T.safe_text("nombre").alias("nombre_clean"), T.safe_text("enlace").alias("enlace_clean"))


def absolutize_url(spark, data_dir):
    r = raw_rows(spark, data_dir).select("row_id", "enlace", T.normalize_platform("plataforma").alias("_shop"))
    shops = read_table(spark, data_dir, SHOP_SELECTOR).select(F.col("shop").alias("_shop"), "base_url")
    # The selector config holds one row per shop: a bounded broadcast.
    joined = r.join(F.broadcast(shops), "_shop", "left")
    return joined.select("row_id", "enlace", T.absolutize_url("enlace", "base_url").alias("enlace_abs"))


def date_parts(spark, data_dir):
    r = raw_rows(spark, data_dir)
    ts = parse_scrape_time("fecha")
    return r.select("row_id", "fecha", ts.alias("fecha_extraccion")).select(
        "row_id", "fecha", "fecha_extraccion",
        F.year("fecha_extraccion").alias("anio"), F.month("fecha_extraccion").alias("mes"),
        F.dayofmonth("fecha_extraccion").alias("dia"), F.to_date("fecha_extraccion").alias("fecha_dia"),
    )


def filter_noise(spark, data_dir):
    return raw_rows(spark, data_dir).select("row_id", "nombre", T.is_laptop("nombre").alias("is_laptop"))


def filter_noise_variant(spark, data_dir):
    return raw_rows(spark, data_dir).select("row_id", "nombre", T.is_laptop("nombre", T.NOISE_TERMS_VARIANT).alias("is_laptop"))


def dedup_keep_last(spark, data_dir):
    return dedup_raw(raw_rows(spark, data_dir))


def format_price_eu(spark, data_dir):
    return clean_rows(spark, data_dir, "precio_actual_num").select("row_id", "precio_actual_num", P.format_price_eu("precio_actual_num").alias("precio_texto"))


def discount_label(spark, data_dir):
    return clean_rows(spark, data_dir, "descuento_pct").select("row_id", "descuento_pct", P.discount_label("descuento_pct").alias("etiqueta"))


def _per_row_spec(spark, data_dir, name, fn):
    return clean_rows(spark, data_dir, "nombre").select("row_id", "nombre", fn("nombre").alias(name))


# --------------------------------------------------------------- analytics

def daily_evolution(spark, data_dir):
    return A.daily_evolution(clean_rows(spark, data_dir, *_PRICE_COLS))


def price_series(spark, data_dir):
    return A.price_series(clean_rows(spark, data_dir, *_PRICE_COLS))


def price_variation(spark, data_dir):
    return A.price_variation(clean_rows(spark, data_dir, *_PRICE_COLS))


def top_variation(spark, data_dir):
    return A.top_variation(price_variation(spark, data_dir))


def has_variation(spark, data_dir):
    return A.has_variation(price_variation(spark, data_dir))


def platform_summary(spark, data_dir):
    return A.platform_summary(clean_rows(spark, data_dir, *_PRICE_COLS))


def executive_summary(spark, data_dir):
    c = clean_rows(spark, data_dir, *_PRICE_COLS)
    return A.executive_summary(c, A.platform_summary(c), A.price_variation(c))


def top_discounts_latest(spark, data_dir):
    return A.top_discounts_latest(clean_rows(spark, data_dir, *_PRICE_COLS, "enlace"))


def box_summary(spark, data_dir):
    return A.box_summary(clean_rows(spark, data_dir, *_PRICE_COLS))


def benchmark_load(spark, data_dir):
    return X.benchmark_load(read_table(spark, data_dir, MARKET_REF))


def platform_counts(spark, data_dir):
    return A.platform_counts(raw_rows(spark, data_dir))


def etl_audit(spark, data_dir):
    return _etl_audit(raw_rows(spark, data_dir))


def promo_intensity(spark, data_dir):
    return A.promo_intensity(clean_rows(spark, data_dir, *_PRICE_COLS))


def daily_variation_kpi(spark, data_dir):
    return A.daily_variation_kpi(daily_evolution(spark, data_dir))


def platform_price_dispersion(spark, data_dir):
    return ST.platform_price_dispersion(clean_rows(spark, data_dir, *_PRICE_COLS))


def platform_price_ttest(spark, data_dir):
    return ST.platform_price_ttest(clean_rows(spark, data_dir, *_PRICE_COLS))


def platform_price_rank_test(spark, data_dir):
    return ST.platform_price_rank_test(clean_rows(spark, data_dir, *_PRICE_COLS))


def price_change_events(spark, data_dir):
    return ST.price_change_events(clean_rows(spark, data_dir, *_PRICE_COLS))


def price_change_frequency(spark, data_dir):
    return ST.price_change_frequency(clean_rows(spark, data_dir, *_PRICE_COLS))


# ------------------------------------------------------------------- files


# -------------------------------------------------------------- resolution

# Query title used by the ready-made similarity searches.
SEARCH_TITLE = 'Lenovo IdeaPad Slim 3 15IRH10 15.3" i5-13420H/16GB/512GB SSD Windows 11'


def normalize_name(spark, data_dir):
    names = clean_rows(spark, data_dir, "nombre").select("nombre").distinct()
    return names.select("nombre", SIM.normalize_name("nombre").alias("nombre_norm"))


def _search(spark, data_dir, make_udf, query: str):
    q = SIM.normalize_title(query)
    normed = normalize_name(spark, data_dir)
    return normed.select("nombre", "nombre_norm", make_udf(q)("nombre_norm").alias("score"))


def token_sort_ratio(spark, data_dir, query: str = SEARCH_TITLE):
    return _search(spark, data_dir, SIM.token_sort_score_udf, query)


def token_set_ratio(spark, data_dir, query: str = SEARCH_TITLE):
    return _search(spark, data_dir, SIM.token_set_score_udf, query)


def guard_pair_counts(spark, data_dir):
    return M.guard_pair_counts(M.entry_specs(M.entries_of(clean_rows(spark, data_dir, "nombre"))))


def _resolved(spark, data_dir, *columns):
    clean = clean_rows(spark, data_dir, *columns)
    return clean, R.resolve(clean)


def match_edges(spark, data_dir):
    _, res = _resolved(spark, data_dir, "nombre")
    return res.edges()


def connected_components(spark, data_dir):
    _, res = _resolved(spark, data_dir, "nombre")
    return R.component_table(res).drop("grupo_id")


def match_products(spark, data_dir, *columns):
    """Clean rows with their resolved product id."""
    clean, res = _resolved(spark, data_dir, *columns)
    return R.product_ids(clean, res)


def product_ids(spark, data_dir):
    return match_products(spark, data_dir, "nombre").select("row_id", "nombre", "plataforma", "producto_id")


def blocking_recall(spark, data_dir, k_max: int = 3):
    _, res = _resolved(spark, data_dir, "nombre")
    return B.blocking_recall(res.entry_units, res.edges(), k_max)


def match_large_catalogue(spark, data_dir, rare_tokens: int = B.RARE_TOKENS):
    """Groups of titles, matched through their rare tokens; how many pairs were compared goes to the log."""
    res = R.resolve(clean_rows(spark, data_dir, "nombre"), rare_tokens=rare_tokens)
    return R.component_table(res).select("nombre", "plataforma", "grupo_id", "n_entries")


def platform_gap(spark, data_dir):
    return CO.platform_gap(match_products(spark, data_dir, *_PRICE_COLS))


def price_index(spark, data_dir):
    return CO.price_index(clean_rows(spark, data_dir, "precio_actual_num"))


# ------------------------------------------------------------ single offers

def discount_check(spark, data_dir):
    return PC.discount_check(clean_rows(spark, data_dir, "precio_actual_num", "precio_original_num"))


def fair_price(spark, data_dir):
    return PC.fair_price(clean_rows(spark, data_dir, "precio_actual_num"))


def quarantine_lines(spark, data_dir):
    """Set suspicious raw lines aside in a table of their own, the others in one for the clean; returns the first."""
    aside, _ = PC.route_lines(spark, raw_rows(spark, data_dir), work_dir(spark, "quarantine"))
    return aside.select("row_id", "file_name", "line_no", "motivos")


# ------------------------------------------------------------------- pages

def page_block_flags(spark, data_dir):
    return PG.page_block_flags(read_table(spark, data_dir, LISTING_PAGE))


def page_cards(spark, data_dir):
    return PG.page_cards(read_table(spark, data_dir, LISTING_PAGE), read_table(spark, data_dir, SHOP_SELECTOR))


def page_card_counts(spark, data_dir):
    return PG.page_card_counts(read_table(spark, data_dir, LISTING_PAGE), read_table(spark, data_dir, SHOP_SELECTOR))


def page_cards_generic(spark, data_dir):
    return PG.page_cards_generic(read_table(spark, data_dir, LISTING_PAGE))


def scrape_health(spark, data_dir):
    tables = (read_table(spark, data_dir, t) for t in (LISTING_PAGE, SHOP_SELECTOR))
    return SH.scrape_health(raw_rows(spark, data_dir), *tables)


# ------------------------------------------------------- jobs that write


def _matched_with_noise(spark, data_dir):
    """Clean rows, titles that are not laptops included, with product ids: such a title can link two products."""
    rows = clean_listings(raw_rows(spark, data_dir), noise_terms=())
    return R.product_ids(rows, R.resolve(rows))


# ------------------------------------------------------------------ SQL form
# Per-row rules and small jobs stated in DuckDB SQL over views named after the tables.


PARSE_PRICE_EU_SQL = f"SELECT row_id, precio_actual, precio_original, precio_actual_num, precio_original_num FROM ({_PARSED_SQL})"

DISCOUNT_PCT_SQL = f"""
SELECT row_id, precio_actual_num, precio_original_num,
  CASE WHEN precio_actual_num IS NULL OR precio_original_num IS NULL OR precio_original_num <= 0
            OR precio_original_num < precio_actual_num THEN NULL
       ELSE round((precio_original_num - precio_actual_num) / precio_original_num * 100, 2) END AS descuento_pct
FROM ({_PARSED_SQL})"""

NORMALIZE_PLATFORM_SQL = f"SELECT row_id, plataforma_raw, plataforma FROM ({_PARSED_SQL})"

SAFE_TEXT_SQL = f"SELECT row_id, nullif({sql_strip('nombre')}, '') AS nombre_clean, nullif({sql_strip('enlace')}, '') AS enlace_clean FROM listing_raw"

ABSOLUTIZE_URL_SQL = f"""
WITH p AS (SELECT p.row_id, p.plataforma, r.enlace FROM ({_PARSED_SQL}) p JOIN listing_raw r USING (row_id)),
j AS (SELECT p.*, s.base_url, nullif({sql_strip('p.enlace')}, '') AS h, regexp_replace(s.base_url, '/+$', '') AS b
      FROM p LEFT JOIN shop_selector s ON s.shop = p.plataforma)
SELECT row_id, enlace,
  CASE WHEN h IS NULL THEN NULL WHEN starts_with(h, 'http') THEN h WHEN base_url IS NULL THEN h
       WHEN starts_with(h, '/') THEN b || h ELSE b || '/' || h END AS enlace_abs
FROM j"""

DATE_PARTS_SQL = f"""
SELECT row_id, fecha, fecha_extraccion, CAST(year(fecha_extraccion) AS INTEGER) AS anio,
       CAST(month(fecha_extraccion) AS INTEGER) AS mes, CAST(day(fecha_extraccion) AS INTEGER) AS dia,
       CAST(fecha_extraccion AS DATE) AS fecha_dia
FROM ({_PARSED_SQL})"""

FILTER_NOISE_SQL = f"SELECT row_id, nombre, {sql_is_laptop('nombre')} AS is_laptop FROM listing_raw"

FILTER_NOISE_VARIANT_SQL = f"SELECT row_id, nombre, {sql_is_laptop('nombre', T.NOISE_TERMS_VARIANT)} AS is_laptop FROM listing_raw"

DEDUP_KEEP_LAST_SQL = """
SELECT * FROM listing_raw
QUALIFY row_number() OVER (PARTITION BY nombre, plataforma, fecha ORDER BY row_id DESC) = 1"""

FORMAT_PRICE_EU_SQL = f"""
SELECT row_id, precio_actual_num,
  CASE WHEN precio_actual_num IS NULL THEN '' ELSE
    CAST(CAST(round(precio_actual_num * 100) AS BIGINT) // 100 AS VARCHAR) || ',' ||
    lpad(CAST(CAST(round(precio_actual_num * 100) AS BIGINT) % 100 AS VARCHAR), 2, '0') || '€' END AS precio_texto
FROM ({_CLEAN_SQL})"""

DISCOUNT_LABEL_SQL = f"""
SELECT row_id, descuento_pct,
  CASE WHEN descuento_pct > 0 THEN '-' || CAST(trunc(descuento_pct) AS BIGINT) || '%' ELSE '' END AS etiqueta
FROM ({_CLEAN_SQL})"""

ENRICH_OS_SQL = f"""
SELECT row_id, nombre,
  CASE WHEN contains(upper(nombre), 'CHROME') THEN 'ChromeOS'
       WHEN contains(upper(nombre), 'MACOS') OR contains(upper(nombre), 'MACBOOK') OR contains(upper(nombre), 'APPLE M') THEN 'macOS'
       WHEN contains(upper(nombre), 'WINDOWS 11') THEN 'Windows 11'
       WHEN contains(upper(nombre), 'WINDOWS') THEN 'Windows'
       WHEN contains(upper(nombre), 'LINUX') OR contains(upper(nombre), 'UBUNTU') THEN 'Linux'
       WHEN contains(upper(nombre), 'FREEDOS') OR contains(upper(nombre), 'SIN SISTEMA') THEN 'FreeDOS' END AS sistema_operativo
FROM ({_CLEAN_SQL})"""

_INCH_SQL = '(?:"|″|pulgadas|Pulgadas)'
ENRICH_SCREEN_SQL = f"""
SELECT row_id, nombre, coalesce(
    TRY_CAST(replace(nullif(regexp_extract(nombre, '([0-9]{{2}}[.,][0-9])\\s*{_INCH_SQL}', 1), ''), ',', '.') AS DOUBLE),
    TRY_CAST(nullif(regexp_extract(nombre, '([0-9]{{2}})\\s*{_INCH_SQL}', 1), '') AS DOUBLE)) AS tamanio_pantalla
FROM ({_CLEAN_SQL})"""

_FIRST_GB = "TRY_CAST(nullif(regexp_extract(nombre, '(?i)([0-9]+)\\s*GB', 1), '') AS INTEGER)"

BENCHMARK_LOAD_SQL = """
SELECT brand, name, price, spec_rating, processor, CPU, Ram, Ram_type, ROM, ROM_type, GPU, display_size, OS, warranty,
       TRY_CAST(nullif(regexp_extract(Ram, '([0-9]+)', 1), '') AS INTEGER) AS ram_gb,
       TRY_CAST(nullif(regexp_extract(ROM, '([0-9]+)', 1), '') AS INTEGER) AS almacenamiento_gb,
       price * 0.012 AS precio_eur
FROM market_ref"""
