"""Whether the daily scrape worked: lines captured and pages blocked, by shop and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.text import normalize_platform
from pricelens.operators.clean import sql_platform
from pricelens.sources.pages import PAGE_BLOCK_FLAGS_SQL, is_usable

# The day of a scrape in its file name; simulated days carry the time 0000.
SCRAPE_FILE = r"^precios_portatiles_([0-9]{8})_(?!0000)[0-9]{4}\.csv\z"
# A day is thin below this share of the shop's usual lines.
THIN_SHARE = 0.5


def scrape_health(raw: DataFrame, pages: DataFrame, shops: DataFrame) -> DataFrame:
    """One row per shop and day from the first scrape to the last, days without any file included.

    ``estado`` is ``falta`` without lines, ``escaso`` below half the median
    lines of the shop's days that have some, else ``normal``.
    """
    # Files and platform spellings are few; names are read once for each instead of once a line.
    files = raw.groupBy("file_name", "plataforma").agg(F.count(F.lit(1)).alias("n"))
    day = F.try_to_date(F.regexp_extract("file_name", SCRAPE_FILE, 1), "yyyyMMdd")
    lines = files.select(normalize_platform("plataforma").alias("shop"), day.alias("fecha_dia"), "n").filter("fecha_dia is not null")
    span = lines.agg(F.min("fecha_dia").alias("first"), F.max("fecha_dia").alias("last"))
    # The span is one row.
    days = shops.select("shop").join(F.broadcast(span)).select("shop", F.explode(F.sequence("first", "last")).alias("fecha_dia"))

    captured = lines.groupBy("shop", "fecha_dia").agg(F.sum("n").alias("captured"))
    fetched = pages.groupBy("shop", F.to_date("fetched_at").alias("fecha_dia")).agg(F.count(F.lit(1)).alias("fetched"), F.count_if(~is_usable()).alias("blocked"))
    table = days.join(captured, ["shop", "fecha_dia"], "left").join(fetched, ["shop", "fecha_dia"], "left")
    usual = F.percentile("captured", F.lit(0.5)).over(Window.partitionBy("shop"))  # one row a day; null for days without lines
    state = F.when(F.col("captured").isNull(), "falta").when(F.col("captured") < usual * THIN_SHARE, "escaso").otherwise("normal")
    counts = {"n_lineas": "captured", "n_paginas": "fetched", "n_bloqueadas": "blocked"}
    return table.select("shop", "fecha_dia", *(F.coalesce(c, F.lit(0)).alias(name) for name, c in counts.items()), state.alias("estado"))


SCRAPE_HEALTH_SQL = rf"""
WITH l AS (
  SELECT {sql_platform('plataforma')} AS shop, CAST(try_strptime(substr(file_name, 20, 8), '%Y%m%d') AS DATE) AS fecha_dia
  FROM listing_raw
  WHERE regexp_full_match(file_name, 'precios_portatiles_[0-9]{{8}}_[0-9]{{4}}\.csv') AND NOT ends_with(file_name, '_0000.csv')),
s AS (
  SELECT shop, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS fecha_dia
  FROM shop_selector, (SELECT min(fecha_dia) AS lo, max(fecha_dia) AS hi FROM l)),
n AS (SELECT shop, fecha_dia, count(*) AS n FROM l GROUP BY ALL),
p AS (
  SELECT f.shop, CAST(fetched_at AS DATE) AS fecha_dia, count(*) AS pages, count(*) FILTER (WHERE NOT usable) AS blocked
  FROM ({PAGE_BLOCK_FLAGS_SQL}) f JOIN listing_page USING (page_id) GROUP BY ALL)
SELECT shop, fecha_dia, coalesce(n, 0) AS n_lineas, coalesce(pages, 0) AS n_paginas, coalesce(blocked, 0) AS n_bloqueadas,
       CASE WHEN n IS NULL THEN 'falta' WHEN n < median(n) OVER (PARTITION BY shop) / 2 THEN 'escaso' ELSE 'normal' END AS estado
FROM s LEFT JOIN n USING (shop, fecha_dia) LEFT JOIN p USING (shop, fecha_dia)"""
