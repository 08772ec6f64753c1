"""Price alerts as a Structured Streaming job: each new offer that is cheaper than all before.

Lines arrive in the order of ``row_id``. The lowest price of each title and
platform is kept between batches, as one small table for each batch that
holds only what is new or lower. A batch reads those of earlier batches and
writes folders named after its own number, so one that a crash cut short is
replayed with the same outcome, and no alert appears twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.functions.text import is_laptop
from pricelens.operators.clean import PARSED_LISTINGS_SQL, parse_listings, sql_is_laptop
from pricelens.session import checkpoint_dir
from pricelens.streaming.incremental import RAW_STREAM_SCHEMA

OFFER = ["nombre", "plataforma"]
# An offer with more lines than this is worked on in several parts.
PART_LINES = 100_000

LOWS = "nombre string, plataforma string, minimo double"
ALERTS = (
    "row_id bigint, nombre string, plataforma string, fecha_extraccion timestamp, "
    "precio_actual_num double, minimo_anterior double, bajada_pct double"
)


def cheaper_than_before(lines: DataFrame, known: DataFrame, part_lines: int = PART_LINES) -> DataFrame:
    """Lines whose price is below all of the same title and platform with a smaller ``row_id``, and below ``known``.

    The lowest price before a part of ``part_lines`` ids comes from one row
    for each part, so that a title with much of the table is no single task.
    """
    lines = lines.withColumn("part", F.floor(F.col("row_id") / part_lines))
    earlier = Window.partitionBy(*OFFER).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy(*OFFER, "part").agg(F.min("precio_actual_num").alias("low")).withColumn("earlier", F.min("low").over(earlier))
    starts = parts.join(known, OFFER, "left").select(*OFFER, "part", F.least("earlier", "minimo").alias("start"))
    within = Window.partitionBy(*OFFER, "part").orderBy("row_id").rowsBetween(Window.unboundedPreceding, -1)
    price, lowest = F.col("precio_actual_num"), F.col("minimo_anterior")
    before = F.least("start", F.min("precio_actual_num").over(within)).alias("minimo_anterior")
    compared = lines.join(starts, [*OFFER, "part"]).select("row_id", *OFFER, "fecha_extraccion", "precio_actual_num", before)
    return compared.filter(price < lowest).withColumn("bajada_pct", (lowest - price) / lowest * 100)


def add_batch(raw: DataFrame, folder: str, batch: int) -> None:
    """Write the alerts of one batch, and the lowest prices that it brought."""
    parsed = parse_listings(raw).select("row_id", *OFFER, "fecha_extraccion", "precio_actual_num")
    lines = parsed.dropna(subset=["nombre", "precio_actual_num", "fecha_extraccion"]).filter(is_laptop("nombre")).checkpoint()
    lows = raw.sparkSession.read.schema(f"{LOWS}, batch bigint").parquet(f"{folder}/lows").filter(F.col("batch") < batch)
    known = lows.groupBy(*OFFER).agg(F.min("minimo").alias("minimo"))
    cheaper_than_before(lines, known).write.mode("overwrite").parquet(f"{folder}/alerts/batch={batch}")
    new = lines.groupBy(*OFFER).agg(F.min("precio_actual_num").alias("low")).join(known, OFFER, "left").filter("minimo is null or low < minimo")
    new.select(*OFFER, F.col("low").alias("minimo")).write.mode("overwrite").parquet(f"{folder}/lows/batch={batch}")


def run_alerts(spark: SparkSession, source_dir: str, folder: str, max_files_per_trigger: int | None = None) -> None:
    """Look for alerts in all raw files that are new under ``source_dir`` (parquet), then stop.

    With ``max_files_per_trigger``, files must have landed in the order of their ``row_id``.
    """
    checkpoint_dir(spark)
    folder = folder.rstrip("/")
    for table, schema in (("lows", LOWS), ("alerts", ALERTS)):  # an empty start, so that every batch has one before it
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{folder}/{table}/batch=-1")
    reader = spark.readStream.schema(RAW_STREAM_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(source_dir).writeStream.foreachBatch(lambda raw, batch: add_batch(raw, folder, batch))
    stream.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start().awaitTermination()


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """All alerts so far."""
    return spark.read.schema(f"{ALERTS}, batch bigint").parquet(f"{folder.rstrip('/')}/alerts").drop("batch")


PRICE_ALERTS_SQL = f"""
SELECT row_id, nombre, plataforma, fecha_extraccion, precio_actual_num, minimo_anterior,
       (minimo_anterior - precio_actual_num) / minimo_anterior * 100 AS bajada_pct
FROM (
  SELECT *, min(precio_actual_num) OVER (PARTITION BY nombre, plataforma ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS minimo_anterior
  FROM ({PARSED_LISTINGS_SQL})
  WHERE nombre IS NOT NULL AND precio_actual_num IS NOT NULL AND fecha_extraccion IS NOT NULL AND {sql_is_laptop('nombre')})
WHERE precio_actual_num < minimo_anterior"""
