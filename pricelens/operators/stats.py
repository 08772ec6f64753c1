"""Statistics over clean listing prices: dispersion, platform tests, price changes.

Pairwise platform tests are computed from per-platform aggregates (moments,
or value histograms), so the row-level data is scanned once and only small
per-platform tables are paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.text import signature
from pricelens.operators.clean import CLEAN_LISTINGS_SQL, _WS
from pricelens.session import checkpoint_dir

# Width (EUR) of the price buckets of the rank test's two-level prefix sums.
PRICE_BUCKET = 10.0


def platform_price_dispersion(clean: DataFrame) -> DataFrame:
    """Per platform: rows, mean, sample standard deviation and coefficient of variation."""
    g = clean.groupBy("plataforma").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("precio_actual_num").alias("media"),
        F.stddev_samp("precio_actual_num").alias("desviacion"),
    )
    return g.select(
        "plataforma", "n", "media",
        F.when(F.col("n") >= 2, F.col("desviacion")).alias("desviacion"),
        F.when((F.col("n") >= 2) & (F.col("media") != 0), F.col("desviacion") / F.col("media")).alias("cv"),
    )


def _platform_pairs(per_platform: DataFrame) -> DataFrame:
    """Pairs a < b of a per-platform table (one row per platform on each side)."""
    a = per_platform.select([F.col(c).alias(c + "_a") for c in per_platform.columns])
    b = per_platform.select([F.col(c).alias(c + "_b") for c in per_platform.columns])
    # Both sides hold one row per platform: the pair table is platforms^2 / 2 rows.
    return a.join(b, F.col("plataforma_a") < F.col("plataforma_b"))


def platform_price_ttest(clean: DataFrame) -> DataFrame:
    """Welch t statistic and Welch–Satterthwaite degrees of freedom for each platform pair."""
    m = clean.groupBy("plataforma").agg(
        F.count(F.lit(1)).alias("n"), F.avg("precio_actual_num").alias("m"), F.var_samp("precio_actual_num").alias("v")
    ).filter(F.col("n") >= 2)
    p = _platform_pairs(m)
    sa = F.col("v_a") / F.col("n_a")
    sb = F.col("v_b") / F.col("n_b")
    se2 = sa + sb
    denom = sa * sa / (F.col("n_a") - 1) + sb * sb / (F.col("n_b") - 1)
    return p.select(
        "plataforma_a", "plataforma_b", "n_a", "n_b",
        F.when(se2 > 0, (F.col("m_a") - F.col("m_b")) / F.sqrt(se2)).alias("t"),
        F.when(denom > 0, se2 * se2 / denom).alias("gl"),
    )


def platform_price_rank_test(clean: DataFrame, bucket_width: float = PRICE_BUCKET) -> DataFrame:
    """Mann–Whitney U (mid-ranks for ties, no tie correction in z) for each platform pair.

    u_a counts pairs (x in a, y in b) with y < x, plus half the ties. It is
    computed from per-platform value histograms. b's count below each
    distinct value is a prefix sum split in two levels, so no window
    partition holds a whole platform pair: a running sum inside each
    (pair, price bucket) plus the bucket's offset, itself a running sum over
    the pair's bucket totals (one row per bucket).
    """
    # The histogram (one row per platform and distinct price) is the only
    # pass over the rows; it is pinned so every branch below reads it.
    checkpoint_dir(clean.sparkSession)
    hist = clean.groupBy("plataforma", F.col("precio_actual_num").alias("x")).agg(F.count(F.lit(1)).alias("c")).checkpoint()
    plats = hist.groupBy("plataforma").agg(F.sum("c").alias("n"))
    pairs = _platform_pairs(plats).select("plataforma_a", "plataforma_b", "n_a", "n_b")
    side_a = hist.join(pairs, hist["plataforma"] == pairs["plataforma_a"]).select(
        "plataforma_a", "plataforma_b", "x", F.col("c").alias("ca"), F.lit(0).cast("long").alias("cb")
    )
    side_b = hist.join(pairs, hist["plataforma"] == pairs["plataforma_b"]).select(
        "plataforma_a", "plataforma_b", "x", F.lit(0).cast("long").alias("ca"), F.col("c").alias("cb")
    )
    pair_bucket = ["plataforma_a", "plataforma_b", "_bucket"]
    # Hash by (pair, bucket) once: the value aggregate and the in-bucket
    # window both reuse this partitioning.
    per_value = (
        side_a.unionByName(side_b)
        .withColumn("_bucket", F.floor(F.col("x") / bucket_width))
        .repartition(*pair_bucket)
        .groupBy(*pair_bucket, "x")
        .agg(F.sum("ca").alias("ca"), F.sum("cb").alias("cb"))
    )
    inside = Window.partitionBy(*pair_bucket).orderBy("x").rowsBetween(Window.unboundedPreceding, -1)
    per_value = per_value.withColumn("_in", F.coalesce(F.sum("cb").over(inside), F.lit(0)))
    buckets = per_value.groupBy(*pair_bucket).agg(F.sum("cb").alias("_cb"))
    # One row per (pair, bucket): the partition of a pair holds its buckets only.
    earlier = Window.partitionBy("plataforma_a", "plataforma_b").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select(*pair_bucket, F.coalesce(F.sum("_cb").over(earlier), F.lit(0)).alias("_off"))
    acc = per_value.join(offsets, pair_bucket).withColumn("b_below", F.col("_off") + F.col("_in"))
    u = acc.groupBy("plataforma_a", "plataforma_b").agg(
        F.sum(F.col("ca") * (F.col("b_below") + F.col("cb") / 2.0)).alias("u_a")
    )
    out = pairs.join(u, ["plataforma_a", "plataforma_b"], "left")
    # As doubles: the product of three counts leaves the range of a long at two million rows a platform.
    nab = F.col("n_a").cast("double") * F.col("n_b")
    u_a = F.coalesce(F.col("u_a"), F.lit(0.0))
    return out.select(
        "plataforma_a", "plataforma_b", "n_a", "n_b",
        u_a.alias("u_a"),
        (nab - u_a).alias("u_b"),
        ((u_a - nab / 2.0) / F.sqrt(nab * (F.col("n_a") + F.col("n_b") + 1) / 12.0)).alias("z"),
    )


def daily_signature_prices(clean: DataFrame) -> DataFrame:
    """Minimum current price per (platform, title signature, day)."""
    return clean.groupBy("plataforma", signature("nombre").alias("firma"), F.to_date("fecha_extraccion").alias("fecha_dia")).agg(
        F.min("precio_actual_num").alias("precio")
    )


def _transitions(daily: DataFrame) -> DataFrame:
    # A window partition is one (platform, signature): one row per observed day.
    w = Window.partitionBy("plataforma", "firma").orderBy("fecha_dia")
    return daily.withColumn("precio_anterior", F.lag("precio").over(w)).filter(F.col("precio_anterior").isNotNull())


def price_change_events(clean: DataFrame) -> DataFrame:
    """Days on which a signature's daily price differs from its previous observed day."""
    t = _transitions(daily_signature_prices(clean)).filter(F.col("precio") != F.col("precio_anterior"))
    cambio = F.col("precio") - F.col("precio_anterior")
    return t.select(
        "plataforma", "firma", "fecha_dia", "precio_anterior", "precio",
        cambio.alias("cambio"),
        F.when(F.col("precio_anterior") != 0, cambio / F.col("precio_anterior") * 100).alias("cambio_pct"),
    )


def price_change_frequency(clean: DataFrame) -> DataFrame:
    """Per platform: observed-day transitions, changes, their frequency, mean size, rises and falls."""
    daily = daily_signature_prices(clean)
    t = _transitions(daily).withColumn("cambio", F.col("precio") - F.col("precio_anterior"))
    per = t.groupBy("plataforma").agg(
        F.count(F.lit(1)).alias("n_transiciones"),
        F.count_if(F.col("cambio") != 0).alias("n_cambios"),
        F.avg(F.when(F.col("cambio") != 0, F.abs("cambio"))).alias("cambio_abs_medio"),
        F.count_if(F.col("cambio") > 0).alias("n_subidas"),
        F.count_if(F.col("cambio") < 0).alias("n_bajadas"),
    )
    plats = daily.select("plataforma").distinct()
    out = plats.join(per, "plataforma", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "plataforma",
        F.coalesce("n_transiciones", zero).alias("n_transiciones"),
        F.coalesce("n_cambios", zero).alias("n_cambios"),
        F.when(F.col("n_transiciones") > 0, F.col("n_cambios") / F.col("n_transiciones")).alias("frecuencia"),
        "cambio_abs_medio",
        F.coalesce("n_subidas", zero).alias("n_subidas"),
        F.coalesce("n_bajadas", zero).alias("n_bajadas"),
    )


# ------------------------------------------------------------------ SQL form

_CLEAN = f"WITH clean AS ({CLEAN_LISTINGS_SQL})"
_FIRMA = f"substring(regexp_replace(lower(nombre), '{_WS}+', ' ', 'g'), 1, 90)"

PLATFORM_PRICE_DISPERSION_SQL = f"""{_CLEAN}
SELECT plataforma, count(*) AS n, avg(precio_actual_num) AS media,
       CASE WHEN count(*) >= 2 THEN stddev_samp(precio_actual_num) END AS desviacion,
       CASE WHEN count(*) >= 2 AND avg(precio_actual_num) <> 0 THEN stddev_samp(precio_actual_num) / avg(precio_actual_num) END AS cv
FROM clean GROUP BY plataforma"""

PLATFORM_PRICE_TTEST_SQL = f"""{_CLEAN},
m AS (SELECT plataforma, count(*) AS n, avg(precio_actual_num) AS m, var_samp(precio_actual_num) AS v
      FROM clean GROUP BY plataforma HAVING count(*) >= 2)
SELECT a.plataforma AS plataforma_a, b.plataforma AS plataforma_b, a.n AS n_a, b.n AS n_b,
       CASE WHEN a.v / a.n + b.v / b.n > 0 THEN (a.m - b.m) / sqrt(a.v / a.n + b.v / b.n) END AS t,
       CASE WHEN (a.v / a.n) ^ 2 / (a.n - 1) + (b.v / b.n) ^ 2 / (b.n - 1) > 0
            THEN (a.v / a.n + b.v / b.n) ^ 2 / ((a.v / a.n) ^ 2 / (a.n - 1) + (b.v / b.n) ^ 2 / (b.n - 1)) END AS gl
FROM m a JOIN m b ON a.plataforma < b.plataforma"""

PLATFORM_PRICE_RANK_TEST_SQL = f"""{_CLEAN},
p AS (SELECT DISTINCT plataforma FROM clean),
pairs AS (SELECT a.plataforma AS pa, b.plataforma AS pb FROM p a JOIN p b ON a.plataforma < b.plataforma),
pooled AS (
  SELECT pairs.pa, pairs.pb, c.plataforma = pairs.pa AS is_a, c.precio_actual_num AS x
  FROM pairs JOIN clean c ON c.plataforma = pairs.pa OR c.plataforma = pairs.pb),
ranked AS (SELECT *, rank() OVER (PARTITION BY pa, pb ORDER BY x)
                   + (count(*) OVER (PARTITION BY pa, pb, x) - 1) / 2.0 AS r FROM pooled),
s AS (SELECT pa, pb, count(*) FILTER (WHERE is_a) AS n_a, count(*) FILTER (WHERE NOT is_a) AS n_b,
             sum(r) FILTER (WHERE is_a) AS r_a FROM ranked GROUP BY pa, pb)
SELECT pa AS plataforma_a, pb AS plataforma_b, n_a, n_b, r_a - n_a * (n_a + 1) / 2.0 AS u_a,
       n_a * n_b - (r_a - n_a * (n_a + 1) / 2.0) AS u_b,
       (r_a - n_a * (n_a + 1) / 2.0 - n_a * n_b / 2.0) / sqrt(n_a * n_b * (n_a + n_b + 1) / 12.0) AS z
FROM s"""

_DAILY = f"""{_CLEAN},
daily AS (SELECT plataforma, {_FIRMA} AS firma, CAST(fecha_extraccion AS DATE) AS fecha_dia, min(precio_actual_num) AS precio
          FROM clean GROUP BY 1, 2, 3),
tr AS (SELECT *, lag(precio) OVER (PARTITION BY plataforma, firma ORDER BY fecha_dia) AS precio_anterior FROM daily)"""

PRICE_CHANGE_EVENTS_SQL = f"""{_DAILY}
SELECT plataforma, firma, fecha_dia, precio_anterior, precio, precio - precio_anterior AS cambio,
       CASE WHEN precio_anterior <> 0 THEN (precio - precio_anterior) / precio_anterior * 100 END AS cambio_pct
FROM tr WHERE precio_anterior IS NOT NULL AND precio <> precio_anterior"""

PRICE_CHANGE_FREQUENCY_SQL = f"""{_DAILY}
SELECT plataforma, count(precio_anterior) AS n_transiciones,
       count(*) FILTER (WHERE precio <> precio_anterior) AS n_cambios,
       CASE WHEN count(precio_anterior) > 0 THEN count(*) FILTER (WHERE precio <> precio_anterior) / count(precio_anterior) END AS frecuencia,
       avg(abs(precio - precio_anterior)) FILTER (WHERE precio <> precio_anterior) AS cambio_abs_medio,
       count(*) FILTER (WHERE precio > precio_anterior) AS n_subidas,
       count(*) FILTER (WHERE precio < precio_anterior) AS n_bajadas
FROM tr GROUP BY plataforma"""
