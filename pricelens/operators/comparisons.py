"""Prices compared like with like: a title with itself over time, a product across platforms on the same day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.operators.clean import CLEAN_LISTINGS_SQL


def exact_medians(rows: DataFrame, keys: Sequence[str], value: str, width: float) -> DataFrame:
    """``keys`` and ``mediana``, the exact median of the non-null values of each group, of any size.

    Values are counted in buckets ``width`` wide. Only the values of the one or
    two buckets that hold the middle are then put in order, so no task sees
    all values of a group.
    """
    keys = list(keys)
    counts = rows.filter(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("bucket", F.floor(F.col("v") / width))
    buckets = counts.groupBy(*keys, "bucket").agg(F.sum("n").alias("held"))
    group = Window.partitionBy(*keys)
    total = F.sum("held").over(group)
    buckets = buckets.select(
        *keys, "bucket", "held", F.sum("held").over(group.orderBy("bucket")).alias("reached"),
        F.floor((total + 1) / 2).alias("low"), (F.floor(total / 2) + 1).alias("high"),
    )
    middle = buckets.filter("reached >= low and reached - held < high").select(*keys, "bucket", (F.col("reached") - F.col("held")).alias("before"), "low", "high")
    rank = F.col("before") + F.sum("n").over(Window.partitionBy(*keys, "bucket").orderBy("v"))
    ranked = counts.join(middle, [*keys, "bucket"]).withColumn("rank", rank)
    return ranked.filter("rank >= low and rank - n < high").groupBy(*keys).agg(((F.min("v") + F.max("v")) / 2).alias("mediana"))


# --------------------------------------------------------------- price index

def price_index(clean: DataFrame) -> DataFrame:
    """Weekly price level of each platform, 100 being usual: the median over titles of this week's price by that of their other weeks.

    A title that is new, or gone, changes nothing, nor does a dear one weigh
    more than a cheap one. Titles seen in one week only are counted in
    ``n_titulos`` but have nothing to be compared with.
    """
    week = F.trunc(F.to_date("fecha_extraccion"), "week")
    weekly = clean.filter("precio_actual_num > 0").groupBy("plataforma", "nombre", week.alias("semana")).agg(F.percentile("precio_actual_num", F.lit(0.5)).alias("price"))
    # One entry a week. Without its own, the middle of the others moves by one place at most.
    titles = weekly.groupBy("plataforma", "nombre").agg(F.sort_array(F.collect_list(F.struct("price", "semana"))).alias("weeks"))
    each = titles.select("plataforma", "weeks", F.posexplode("weeks").alias("own", "week"))
    others = F.size("weeks") - 1

    def other(place):
        return F.get("weeks", (place + (place >= F.col("own")).cast("int")).cast("int"))["price"]

    usual = F.when(others > 0, (other(F.floor((others - 1) / 2)) + other(F.floor(others / 2))) / 2)
    ratios = each.select("plataforma", F.col("week.semana").alias("semana"), (F.col("week.price") / usual).alias("ratio"))
    counts = ratios.groupBy("plataforma", "semana").agg(F.count(F.lit(1)).alias("n_titulos"), F.count("ratio").alias("n_comparables"))
    medians = exact_medians(ratios, ["plataforma", "semana"], "ratio", width=0.001)
    return counts.join(medians, ["plataforma", "semana"], "left").select("plataforma", "semana", "n_titulos", "n_comparables", (F.col("mediana") * 100).alias("indice"))


PRICE_INDEX_SQL = f"""
WITH w AS (
  SELECT plataforma, nombre, CAST(date_trunc('week', fecha_extraccion) AS DATE) AS semana, median(precio_actual_num) AS p
  FROM ({CLEAN_LISTINGS_SQL}) WHERE precio_actual_num > 0 GROUP BY ALL),
u AS (
  SELECT a.plataforma, a.nombre, a.semana, a.p, median(b.p) AS usual
  FROM w a LEFT JOIN w b ON a.plataforma = b.plataforma AND a.nombre = b.nombre AND a.semana <> b.semana GROUP BY ALL)
SELECT plataforma, semana, count(*) AS n_titulos, count(usual) AS n_comparables, 100 * median(p / usual) AS indice
FROM u GROUP BY plataforma, semana"""


# -------------------------------------------------------------- platform gap

def platform_gap(rows: DataFrame) -> DataFrame:
    """How much cheaper one platform is than another, in percent, for the same product on the same day.

    ``rows`` carry a ``producto_id``. Each product counts once for a pair of
    platforms, by the median of its days, however often it was seen.
    """
    daily = rows.filter("precio_actual_num > 0").groupBy("producto_id", "plataforma", F.to_date("fecha_extraccion").alias("day")).agg(F.min("precio_actual_num").alias("price"))
    a, b = (daily.select("producto_id", "day", F.col("plataforma").alias(f"plataforma_{s}"), F.col("price").alias(f"price_{s}")) for s in "ab")
    # A product has one row per platform and day here, so the pairs stay few.
    compared = a.join(b, ["producto_id", "day"]).filter("plataforma_a < plataforma_b")
    pair = ["plataforma_a", "plataforma_b"]
    difference = (F.col("price_a") - F.col("price_b")) / F.col("price_b") * 100
    products = compared.groupBy(*pair, "producto_id").agg(F.count(F.lit(1)).alias("n"), F.percentile(difference, F.lit(0.5)).alias("gap"))
    counts = products.groupBy(*pair).agg(
        F.sum("n").alias("n_comparaciones"), F.count(F.lit(1)).alias("n_productos"),
        F.count_if(F.col("gap") < 0).alias("n_a_barata"), F.count_if(F.col("gap") > 0).alias("n_b_barata"),
    )
    return counts.join(exact_medians(products, pair, "gap", width=0.1), pair).select(
        *pair, "n_comparaciones", "n_productos", F.col("mediana").alias("brecha_pct"), "n_a_barata", "n_b_barata"
    )


#: Over a view ``matched`` of clean rows with their ``producto_id``.
PLATFORM_GAP_SQL = """
WITH d AS (
  SELECT producto_id, plataforma, CAST(fecha_extraccion AS DATE) AS dia, min(precio_actual_num) AS p
  FROM matched WHERE precio_actual_num > 0 GROUP BY ALL),
g AS (
  SELECT a.plataforma AS plataforma_a, b.plataforma AS plataforma_b, producto_id, count(*) AS n, median((a.p - b.p) / b.p * 100) AS gap
  FROM d a JOIN d b USING (producto_id, dia) WHERE a.plataforma < b.plataforma GROUP BY ALL)
SELECT plataforma_a, plataforma_b, CAST(sum(n) AS BIGINT) AS n_comparaciones, count(*) AS n_productos, median(gap) AS brecha_pct,
       count(*) FILTER (WHERE gap < 0) AS n_a_barata, count(*) FILTER (WHERE gap > 0) AS n_b_barata
FROM g GROUP BY plataforma_a, plataforma_b"""
