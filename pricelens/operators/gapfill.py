"""Stand-in rows for days on which a product of the newest real snapshot has no observation.

For every template entry (the newest real snapshot's rows, one per title and
platform) and every day of the range without a real row, one simulated row
is made. Its price is deterministic: linear between the entry's nearest
observed days before and after (the last or next known price at the edges,
the template price with no observation at all), clamped to the band
[0.85, 1.10] x template price on whole cents. Real days are never
overwritten: the spine is anti-joined with the observed days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.prices import discount_label, discount_pct, format_price_eu
from pricelens.operators.clean import keep_last
from pricelens.session import checkpoint_dir
from pricelens.sources.files import RAW_PREFIX, SIMULATED_SUFFIX

LOW_BAND = 85  # percent of the template price
HIGH_BAND = 110

GAP_COLUMNS = (
    "nombre", "plataforma", "fecha_extraccion", "anio", "mes", "dia", "precio_actual_num", "precio_original_num",
    "descuento_pct", "descuento", "precio_actual", "es_simulado",
)


def templates(clean: DataFrame) -> DataFrame:
    """Rows of the newest real snapshot file, one per (nombre, plataforma), the largest row_id."""
    name = F.col("file_name")
    real = clean.filter(name.startswith(RAW_PREFIX) & ~name.endswith(SIMULATED_SUFFIX))
    newest = real.agg(F.max("file_name").alias("_newest"))
    # A global aggregate is one row: a bounded broadcast.
    latest = real.join(F.broadcast(newest), real["file_name"] == newest["_newest"], "left_semi")
    latest = latest.filter(F.col("precio_actual_num").isNotNull())
    return keep_last(latest.select("row_id", "nombre", "plataforma", "precio_actual_num", "precio_original_num"), ["nombre", "plataforma"])


def gap_fill(clean: DataFrame, start: dt.date | str | None = None, end: dt.date | str | None = None) -> DataFrame:
    """Simulated rows for missing (template entry, day) cells of [start, end] (defaults: the data's date range).

    The date range, the templates and the observed days all read the clean
    rows; the columns they use are pinned once with a reliable checkpoint so
    the cleaning shuffle runs once instead of once per branch.
    """
    checkpoint_dir(clean.sparkSession)
    clean = clean.select(
        "row_id", "file_name", "nombre", "plataforma", "fecha_extraccion", "precio_actual_num", "precio_original_num"
    ).checkpoint()
    day = F.to_date("fecha_extraccion")
    bounds = clean.agg(F.min(day).alias("_d0"), F.max(day).alias("_d1"))
    if start is not None:
        bounds = bounds.withColumn("_d0", F.lit(str(start)).cast("date"))
    if end is not None:
        bounds = bounds.withColumn("_d1", F.lit(str(end)).cast("date"))
    tpl = templates(clean).select(
        "nombre", "plataforma", F.col("precio_actual_num").alias("_base"), F.col("precio_original_num").alias("_orig")
    )
    # ``bounds`` is one row: a bounded broadcast. Each template gets its own day spine.
    spine = tpl.withColumn("_one", F.lit(1)).join(F.broadcast(bounds.withColumn("_one", F.lit(1))), "_one").select(
        "nombre", "plataforma", "_base", "_orig", F.explode(F.sequence("_d0", "_d1", F.expr("INTERVAL 1 DAY"))).alias("d")
    )
    observed = (
        clean.join(tpl.select("nombre", "plataforma"), ["nombre", "plataforma"], "left_semi")
        .groupBy("nombre", "plataforma", day.alias("d"))
        .agg(F.min("precio_actual_num").alias("_obs"))
    )
    missing = spine.join(observed, ["nombre", "plataforma", "d"], "left_anti")
    cells = missing.select("nombre", "plataforma", "d", "_base", "_orig", F.lit(None).cast("double").alias("_obs")).unionByName(
        observed.join(tpl, ["nombre", "plataforma"]).select("nombre", "plataforma", "d", "_base", "_orig", "_obs")
    )
    # A window partition is one entry: one row per day of the range.
    # Both neighbours use growing frames (the next observation is the last
    # one before the row in descending day order): a frame that shrinks to
    # the end of the partition is re-aggregated for every row.
    entry = Window.partitionBy("nombre", "plataforma")
    before = entry.orderBy("d").rowsBetween(Window.unboundedPreceding, -1)
    after = entry.orderBy(F.col("d").desc()).rowsBetween(Window.unboundedPreceding, -1)
    obs_day = F.when(F.col("_obs").isNotNull(), F.col("d"))
    cells = cells.select(
        "*",
        F.last("_obs", ignorenulls=True).over(before).alias("_p0"),
        F.last(obs_day, ignorenulls=True).over(before).alias("_d0"),
        F.last("_obs", ignorenulls=True).over(after).alias("_p1"),
        F.last(obs_day, ignorenulls=True).over(after).alias("_d1"),
    ).filter(F.col("_obs").isNull())
    span = F.datediff("_d1", "_d0")
    frac = F.datediff("d", "_d0") / span
    guess = (
        F.when(F.col("_p0").isNotNull() & F.col("_p1").isNotNull(), F.col("_p0") + (F.col("_p1") - F.col("_p0")) * frac)
        .when(F.col("_p0").isNotNull(), F.col("_p0"))
        .when(F.col("_p1").isNotNull(), F.col("_p1"))
        .otherwise(F.col("_base"))
    )
    base_c = F.round(F.col("_base") * 100).cast("long")
    lo_c = F.floor((base_c * LOW_BAND + 99) / 100).cast("long")
    hi_c = F.floor(base_c * HIGH_BAND / 100).cast("long")
    cents = F.least(F.greatest(F.round(guess * 100).cast("long"), lo_c), hi_c)
    priced = cells.withColumn("precio_actual_num", cents / 100.0)
    ts = F.to_timestamp(F.col("d"))
    pct = discount_pct("precio_actual_num", "_orig", strict=True)
    return priced.select(
        "nombre", "plataforma",
        ts.alias("fecha_extraccion"), F.year("d").alias("anio"), F.month("d").alias("mes"), F.dayofmonth("d").alias("dia"),
        "precio_actual_num", F.col("_orig").alias("precio_original_num"),
        pct.alias("descuento_pct"), discount_label(pct).alias("descuento"),
        format_price_eu("precio_actual_num").alias("precio_actual"),
        F.lit(True).alias("es_simulado"),
    )


def with_real_rows(clean: DataFrame, filled: DataFrame) -> DataFrame:
    """Real clean rows (es_simulado false) together with the simulated ones."""
    return clean.withColumn("es_simulado", F.lit(False)).unionByName(filled, allowMissingColumns=True)


def write_simulated_days(filled: DataFrame, path: str) -> None:
    """One output folder per simulated day."""
    (
        filled.withColumn("snapshot_date", F.to_date("fecha_extraccion"))
        .hint("rebalance", F.col("snapshot_date"))
        .write.mode("overwrite")
        .partitionBy("snapshot_date")
        .parquet(path)
    )
