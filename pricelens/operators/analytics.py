"""Price analytics over clean listing rows: evolution, variation, summaries, dashboard figures.

Every operator takes clean rows (see ``operators.clean``) and returns a
DataFrame. Grouped figures rely on partial aggregation; top-k reports use
``orderBy().limit()`` (TakeOrderedAndProject) so only k rows per task travel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.specs import cpu_family
from pricelens.functions.text import link_ok, signature
from pricelens.operators.clean import CLEAN_LISTINGS_SQL, _WS, sql_strip


def _ranked(df: DataFrame, order: Sequence, k: int) -> DataFrame:
    """First ``k`` rows by ``order`` with rank 1..k; the sort runs as a top-k."""
    top = df.orderBy(*order).limit(k)
    # The window runs over at most k rows.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def daily_evolution(clean: DataFrame) -> DataFrame:
    """Per day and platform: mean, median and count of current prices.

    The exact median keeps one count per distinct price in its buffer and
    merges partial buffers, so a group's state grows with its distinct
    prices (bounded by the cent grid), not with its rows.
    """
    return (
        clean.groupBy(F.to_date("fecha_extraccion").alias("fecha_dia"), "plataforma")
        .agg(
            F.avg("precio_actual_num").alias("precio_medio"),
            F.median("precio_actual_num").alias("precio_mediano"),
            F.count(F.lit(1)).alias("n_productos"),
        )
        .orderBy("fecha_dia", "plataforma")
    )


def price_series(clean: DataFrame) -> DataFrame:
    """Mean price per platform at each exact scrape time."""
    return clean.groupBy("fecha_extraccion", "plataforma").agg(
        F.avg("precio_actual_num").alias("precio_medio"), F.count(F.lit(1)).alias("n_rows")
    )


def price_variation(clean: DataFrame) -> DataFrame:
    """Price range per (platform, title signature): count, min, max, absolute and relative variation."""
    g = clean.groupBy("plataforma", signature("nombre").alias("firma")).agg(
        F.count(F.lit(1)).alias("observaciones"),
        F.min("precio_actual_num").alias("precio_min"),
        F.max("precio_actual_num").alias("precio_max"),
    )
    abs_var = F.round(F.col("precio_max") - F.col("precio_min"), 2)
    return g.withColumn("variacion_abs", abs_var).withColumn(
        "variacion_pct",
        F.when(F.col("precio_min") == 0, F.lit(None).cast("double")).otherwise(
            F.round(F.col("variacion_abs") / F.col("precio_min") * 100, 2)
        ),
    )


def top_variation(variation: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` signatures with the largest absolute variation, ranked."""
    ranked = _ranked(variation, [F.col("variacion_abs").desc_nulls_last(), F.col("plataforma").asc(), F.col("firma").asc()], k)
    return ranked.select("rank", "plataforma", "firma", "observaciones", "precio_min", "precio_max", "variacion_abs", "variacion_pct")


def has_variation(variation: DataFrame) -> DataFrame:
    """One row: did any signature change price at all?"""
    return variation.agg(F.coalesce(F.bool_or(F.col("variacion_abs") > 0), F.lit(False)).alias("hay_variacion"))


def platform_summary(clean: DataFrame) -> DataFrame:
    """Per platform: count, mean, median, min, max price and mean discount, rounded to cents."""
    return (
        clean.groupBy("plataforma")
        .agg(
            F.count(F.lit(1)).alias("productos"),
            F.round(F.avg("precio_actual_num"), 2).alias("precio_medio"),
            F.round(F.median("precio_actual_num"), 2).alias("precio_mediano"),
            F.round(F.min("precio_actual_num"), 2).alias("precio_min"),
            F.round(F.max("precio_actual_num"), 2).alias("precio_max"),
            F.round(F.avg("descuento_pct"), 2).alias("descuento_medio_pct"),
        )
        .orderBy("precio_medio", "plataforma")
    )


def executive_summary(clean: DataFrame, summary: DataFrame, variation: DataFrame) -> DataFrame:
    """Numbered text lines: sample size, one line per platform, the largest variation or a fallback."""
    no_num = F.lit(None).cast("double")
    no_text = F.lit(None).cast("string")
    total = clean.agg(
        F.concat(F.lit("- Muestra total analizada: "), F.count(F.lit(1)).cast("string"), F.lit(" observaciones")).alias("text")
    ).select("text", F.lit(0).alias("_g"), no_num.alias("_m"), no_text.alias("_p"))
    per_platform = summary.select(
        F.concat(
            F.lit("- "), F.col("plataforma"), F.lit(": n="), F.col("productos").cast("string"),
            F.lit(", precio medio="), F.col("precio_medio").cast("string"),
            F.lit(" EUR, rango=["), F.col("precio_min").cast("string"), F.lit(", "),
            F.col("precio_max").cast("string"), F.lit("] EUR"),
        ).alias("text"),
        F.lit(1).alias("_g"),
        F.col("precio_medio").alias("_m"),
        F.col("plataforma").alias("_p"),
    )
    best = top_variation(variation, 1).agg(
        F.first("variacion_abs").alias("v"),
        F.first("plataforma").alias("p"),
        F.coalesce(F.bool_or(F.col("variacion_abs") > 0), F.lit(False)).alias("any_var"),
    )
    last = best.select(
        F.when(
            F.col("any_var"),
            F.concat(F.lit("- Mayor variacion detectada: "), F.col("v").cast("string"), F.lit(" EUR en "), F.col("p"), F.lit(" (producto_id abreviado).")),
        )
        .otherwise(F.lit("- Aun no hay variacion temporal significativa: se necesita acumular mas dias de extraccion."))
        .alias("text"),
        F.lit(2).alias("_g"), no_num.alias("_m"), no_text.alias("_p"),
    )
    lines = total.unionByName(per_platform).unionByName(last)
    # At most (platforms + 2) rows reach this window.
    w = Window.orderBy("_g", F.col("_m").asc_nulls_first(), F.col("_p").asc_nulls_first())
    return lines.select(F.row_number().over(w).cast("int").alias("line"), "text")


def top_discounts_latest(clean: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest discounts at the newest exact scrape time, with a usable-link flag."""
    newest = clean.agg(F.max("fecha_extraccion").alias("_newest"))
    # A global aggregate is exactly one row: broadcasting it is bounded.
    latest = clean.join(F.broadcast(newest), clean["fecha_extraccion"] == newest["_newest"]).drop("_newest")
    ranked = _ranked(latest, [F.col("descuento_pct").desc_nulls_last(), F.col("row_id").asc()], k)
    return ranked.select(
        "rank", "row_id", "nombre", "plataforma", "precio_actual_num", "descuento_pct", "enlace", link_ok("enlace").alias("link_ok")
    )


def box_summary(clean: DataFrame) -> DataFrame:
    """Box-plot figures per platform: quartiles (linear at (n-1)p), mean, whiskers, outlier count."""
    q = clean.groupBy("plataforma").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("precio_actual_num", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
        F.avg("precio_actual_num").alias("media"),
    ).select(
        "plataforma", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("mediana"), F.col("_q")[2].alias("q3"), "media"
    )
    iqr = F.col("q3") - F.col("q1")
    fences = q.withColumn("_lo", F.col("q1") - 1.5 * iqr).withColumn("_hi", F.col("q3") + 1.5 * iqr)
    x = F.col("precio_actual_num")
    whiskers = (
        clean.select("plataforma", "precio_actual_num")
        .join(fences.select("plataforma", "_lo", "_hi"), "plataforma")
        .groupBy("plataforma")
        .agg(
            F.min(F.when(x >= F.col("_lo"), x)).alias("bigote_inf"),
            F.max(F.when(x <= F.col("_hi"), x)).alias("bigote_sup"),
            F.count_if((x < F.col("_lo")) | (x > F.col("_hi"))).alias("n_atipicos"),
        )
    )
    return fences.join(whiskers, "plataforma").select(
        "plataforma", "n", "q1", "mediana", "q3", "media", "bigote_inf", "bigote_sup", "n_atipicos"
    )


def facet_filter(
    rows: DataFrame,
    platforms: Sequence[str] = (),
    brands: Sequence[str] = (),
    rams: Sequence[int] = (),
) -> DataFrame:
    """Keep rows matching every non-empty selection list; an empty list filters nothing."""
    out = rows
    if platforms:
        out = out.filter(F.col("plataforma").isin(*sorted(set(platforms))))
    if brands:
        out = out.filter(F.col("marca").isin(*sorted(set(brands))))
    if rams:
        out = out.filter(F.col("ram_gb").isin(*sorted(set(int(r) for r in rams))))
    return out


def facet_options(rows: DataFrame) -> DataFrame:
    """Sorted filter choices: platforms, non-null brands, non-null RAM sizes ('N GB' labels)."""
    plat = rows.select(F.lit("plataforma").alias("facet"), F.col("plataforma").alias("value"), F.lit(None).cast("long").alias("_num")).distinct()
    brand = rows.filter(F.col("marca").isNotNull()).select(F.lit("marca").alias("facet"), F.col("marca").alias("value"), F.lit(None).cast("long").alias("_num")).distinct()
    ram = rows.filter(F.col("ram_gb").isNotNull()).select(
        F.lit("ram_gb").alias("facet"), F.col("ram_gb").cast("string").alias("value"), F.col("ram_gb").cast("long").alias("_num")
    ).distinct()
    allv = plat.unionByName(brand).unionByName(ram)
    # One window partition per facet; each holds only that facet's distinct values.
    w = Window.partitionBy("facet").orderBy(F.col("_num").asc_nulls_last(), "value")
    return allv.select(
        "facet",
        "value",
        F.when(F.col("facet") == "ram_gb", F.concat(F.col("value"), F.lit(" GB"))).otherwise(F.col("value")).alias("label"),
        (F.row_number().over(w) - 1).cast("int").alias("pos"),
    )


def ram_price_points(rows: DataFrame) -> DataFrame:
    """Scatter points: rows with RAM and price, title cut to 40 characters."""
    return rows.filter(F.col("ram_gb").isNotNull() & F.col("precio_actual_num").isNotNull()).select(
        "row_id", F.substring("nombre", 1, 40).alias("nombre_corto"), "plataforma", "ram_gb", "precio_actual_num"
    )


def cpu_families(rows: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` CPU families with most rows, count and mean price, shown by ascending count."""
    fam = rows.filter(F.col("cpu").isNotNull()).groupBy(cpu_family("cpu").alias("cpu_familia")).agg(
        F.count(F.lit(1)).alias("cantidad"), F.avg("precio_actual_num").alias("precio_medio")
    )
    top = fam.orderBy(F.col("cantidad").desc(), F.col("cpu_familia").asc()).limit(k)
    return top.select("cpu_familia", "cantidad", "precio_medio").orderBy(F.col("cantidad").asc(), F.col("cpu_familia").desc())


def benchmark_by_ram(market: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Mean price per RAM size in the scraped market and in the benchmark, sizes present in both."""
    m = market.filter(F.col("ram_gb").isNotNull() & F.col("precio_actual_num").isNotNull()).groupBy("ram_gb").agg(
        F.avg("precio_actual_num").alias("precio_medio_mercado")
    )
    b = benchmark.filter(F.col("ram_gb").isNotNull() & F.col("precio_eur").isNotNull()).groupBy("ram_gb").agg(
        F.avg("precio_eur").alias("precio_medio_benchmark")
    )
    return m.join(b, "ram_gb").select(
        F.col("ram_gb").cast("int"), "precio_medio_mercado", "precio_medio_benchmark",
        F.concat(F.col("ram_gb").cast("string"), F.lit(" GB")).alias("etiqueta"),
    )


def platform_counts(raw: DataFrame) -> DataFrame:
    """Lines per platform text as written, null included, largest first."""
    return raw.groupBy("plataforma").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), F.col("plataforma").asc_nulls_last())


def spec_coverage(enriched: DataFrame, columns: Sequence[str] = ("marca", "ram_gb", "almacenamiento_gb", "cpu", "gpu", "tamanio_pantalla", "sistema_operativo")) -> DataFrame:
    """Per spec column: rows with a value, total rows, share in percent, and whether it reaches half."""
    counts = enriched.agg(F.count(F.lit(1)).alias("_total"), *[F.count(F.col(c)).alias(c) for c in columns])
    stacked = counts.select(
        "_total",
        F.explode(F.array(*[F.struct(F.lit(c).alias("columna"), F.col(c).alias("con_valor")) for c in columns])).alias("s"),
    ).select(F.col("s.columna").alias("columna"), F.col("s.con_valor").alias("con_valor"), F.col("_total").alias("total"))
    pct = F.when(F.col("total") > 0, F.round(F.col("con_valor") / F.col("total") * 100, 1))
    return stacked.select("columna", "con_valor", "total", pct.alias("pct"), F.coalesce(pct >= 50, F.lit(False)).alias("suficiente"))


def promo_intensity(clean: DataFrame) -> DataFrame:
    """Per day and platform: rows, rows on discount, their share and mean discount."""
    d = F.col("descuento_pct")
    return clean.groupBy(F.to_date("fecha_extraccion").alias("fecha_dia"), "plataforma").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(d > 0).alias("n_descuento"),
        F.avg(F.when(d > 0, d)).alias("descuento_medio"),
    ).select("fecha_dia", "plataforma", "n", "n_descuento", (F.col("n_descuento") / F.col("n")).alias("cuota"), "descuento_medio")


def daily_variation_kpi(evolution: DataFrame) -> DataFrame:
    """Day-over-day change of each platform's mean price against its previous observed day."""
    # One window partition per platform, holding one row per observed day.
    w = Window.partitionBy("plataforma").orderBy("fecha_dia")
    prev = evolution.select("fecha_dia", "plataforma", "precio_medio", F.lag("precio_medio").over(w).alias("media_anterior"))
    return prev.filter(F.col("media_anterior").isNotNull()).select(
        "fecha_dia", "plataforma", "precio_medio", "media_anterior",
        (F.try_divide(F.col("precio_medio") - F.col("media_anterior"), F.col("media_anterior")) * 100).alias("variacion_pct"),
    )


# ------------------------------------------------------------------ SQL form

_CLEAN = f"WITH clean AS ({CLEAN_LISTINGS_SQL})"
_FIRMA = f"substring(regexp_replace(lower(nombre), '{_WS}+', ' ', 'g'), 1, 90)"

DAILY_EVOLUTION_SQL = f"""{_CLEAN}
SELECT CAST(fecha_extraccion AS DATE) AS fecha_dia, plataforma, avg(precio_actual_num) AS precio_medio,
       median(precio_actual_num) AS precio_mediano, count(*) AS n_productos
FROM clean GROUP BY 1, 2 ORDER BY 1, 2"""

PRICE_SERIES_SQL = f"""{_CLEAN}
SELECT fecha_extraccion, plataforma, avg(precio_actual_num) AS precio_medio, count(*) AS n_rows FROM clean GROUP BY 1, 2"""

PRICE_VARIATION_SQL = f"""{_CLEAN},
g AS (SELECT plataforma, {_FIRMA} AS firma, count(*) AS observaciones, min(precio_actual_num) AS precio_min,
             max(precio_actual_num) AS precio_max FROM clean GROUP BY 1, 2),
v AS (SELECT *, round(precio_max - precio_min, 2) AS variacion_abs FROM g)
SELECT *, CASE WHEN precio_min = 0 THEN NULL ELSE round(variacion_abs / precio_min * 100, 2) END AS variacion_pct FROM v"""

TOP_VARIATION_SQL = f"""WITH pv AS ({PRICE_VARIATION_SQL})
SELECT CAST(row_number() OVER (ORDER BY variacion_abs DESC, plataforma, firma) AS INTEGER) AS rank, *
FROM pv ORDER BY variacion_abs DESC, plataforma, firma LIMIT 20"""

HAS_VARIATION_SQL = f"""WITH pv AS ({PRICE_VARIATION_SQL})
SELECT coalesce(bool_or(variacion_abs > 0), false) AS hay_variacion FROM pv"""

PLATFORM_SUMMARY_SQL = f"""{_CLEAN}
SELECT plataforma, count(*) AS productos, round(avg(precio_actual_num), 2) AS precio_medio,
       round(median(precio_actual_num), 2) AS precio_mediano, round(min(precio_actual_num), 2) AS precio_min,
       round(max(precio_actual_num), 2) AS precio_max, round(avg(descuento_pct), 2) AS descuento_medio_pct
FROM clean GROUP BY plataforma ORDER BY precio_medio"""

TOP_DISCOUNTS_LATEST_SQL = f"""{_CLEAN}
SELECT CAST(row_number() OVER (ORDER BY descuento_pct DESC NULLS LAST, row_id) AS INTEGER) AS rank,
       row_id, nombre, plataforma, precio_actual_num, descuento_pct, enlace,
       coalesce(starts_with({sql_strip('enlace')}, 'http'), false) AS link_ok
FROM clean WHERE fecha_extraccion = (SELECT max(fecha_extraccion) FROM clean)
ORDER BY descuento_pct DESC NULLS LAST, row_id LIMIT 3"""

BOX_SUMMARY_SQL = f"""{_CLEAN},
q AS (SELECT plataforma, count(*) AS n, quantile_cont(precio_actual_num, 0.25) AS q1,
             quantile_cont(precio_actual_num, 0.5) AS mediana, quantile_cont(precio_actual_num, 0.75) AS q3,
             avg(precio_actual_num) AS media FROM clean GROUP BY plataforma),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.plataforma, f.n, f.q1, f.mediana, f.q3, f.media,
       min(c.precio_actual_num) FILTER (WHERE c.precio_actual_num >= f.lo) AS bigote_inf,
       max(c.precio_actual_num) FILTER (WHERE c.precio_actual_num <= f.hi) AS bigote_sup,
       count(*) FILTER (WHERE c.precio_actual_num < f.lo OR c.precio_actual_num > f.hi) AS n_atipicos
FROM f JOIN clean c USING (plataforma)
GROUP BY f.plataforma, f.n, f.q1, f.mediana, f.q3, f.media"""

PLATFORM_COUNTS_SQL = "SELECT plataforma, count(*) AS n FROM listing_raw GROUP BY plataforma ORDER BY n DESC"

PROMO_INTENSITY_SQL = f"""{_CLEAN}
SELECT CAST(fecha_extraccion AS DATE) AS fecha_dia, plataforma, count(*) AS n,
       count(*) FILTER (WHERE descuento_pct > 0) AS n_descuento,
       count(*) FILTER (WHERE descuento_pct > 0) / count(*) AS cuota,
       avg(descuento_pct) FILTER (WHERE descuento_pct > 0) AS descuento_medio
FROM clean GROUP BY 1, 2"""

DAILY_VARIATION_KPI_SQL = f"""WITH e AS ({DAILY_EVOLUTION_SQL}),
l AS (SELECT fecha_dia, plataforma, precio_medio, lag(precio_medio) OVER (PARTITION BY plataforma ORDER BY fecha_dia) AS media_anterior FROM e)
SELECT *, (precio_medio - media_anterior) / media_anterior * 100 AS variacion_pct FROM l WHERE media_anterior IS NOT NULL"""
