"""Readers for the listing tables.

Raw listing columns are always text with a fixed schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Columns of a raw scraped listing line, all text.
RAW_COLUMNS = ("nombre", "precio_actual", "precio_original", "descuento", "valoracion", "plataforma", "fecha", "enlace")
RAW_SCHEMA = StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS])

LISTING_RAW = "listing_raw"
LISTING_PAGE = "listing_page"
SHOP_SELECTOR = "shop_selector"
MARKET_REF = "market_ref"
FILE_INVENTORY = "file_inventory"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One parquet table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_listing_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listing lines with ingest ids; absent raw columns are added as null text."""
    return conform_raw(spread_scan(read_table(spark, data_dir, LISTING_RAW), "row_id"))


def spread_scan(df: DataFrame, key: str, min_partitions: int | None = None) -> DataFrame:
    """Hash-spread, on a unique ``key``, a scan with fewer splits than the cluster has cores.

    Parquet splits by row group, so one large file written as a single row
    group is read, and parsed, by one task. A table stored as many files or
    row groups already has enough splits and is returned as it is, without a
    shuffle. Counting splits plans the scan; it runs no job. Hashing a unique
    column spreads rows evenly and, unlike round-robin, needs no sort to stay
    deterministic when a task is retried.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, key)


def conform_raw(df: DataFrame) -> DataFrame:
    """Add absent raw columns as null text and cast present ones to text."""
    for c in RAW_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
        elif df.schema[c].dataType != StringType():
            df = df.withColumn(c, F.col(c).cast("string"))
    return df
