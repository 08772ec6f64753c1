"""External product lists: the market benchmark and external ingest into the raw schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.dates import format_scrape_time, format_stamp
from pricelens.functions.text import strip_ws
from pricelens.operators.clean import SchemaError
from pricelens.sources.snapshots import write_csv
from pricelens.sources.tables import RAW_COLUMNS

# Indian rupees to euros, as the benchmark is converted.
INR_TO_EUR = 0.012


def first_int(c) -> F.Column:
    """First run of ASCII digits as an integer ('1 TB SSD' -> 1), null when none."""
    return F.nullif(F.regexp_extract(c, r"([0-9]+)", 1), F.lit("")).try_cast("int")


def benchmark_load(market: DataFrame, rate: float = INR_TO_EUR) -> DataFrame:
    """Market list as a benchmark: index columns dropped, RAM / storage numbers, prices in euros."""
    kept = [c for c in market.columns if "Unnamed" not in c]
    out = market.select(*kept)
    if "Ram" in out.columns:
        out = out.withColumn("ram_gb", first_int(F.col("Ram")))
    if "ROM" in out.columns:
        out = out.withColumn("almacenamiento_gb", first_int(F.col("ROM")))
    if "price" in out.columns:
        out = out.withColumn("precio_eur", F.col("price") * F.lit(rate))
    return out


def ingest_external(market: DataFrame, platform: str, name_col: str = "name", price_col: str = "price") -> DataFrame:
    """Map an external list onto the raw listing schema, one line per input row.

    Fails on the driver, before any job, when the name or price column is absent.
    """
    missing = [c for c in (name_col, price_col) if c not in market.columns]
    if missing:
        raise SchemaError(f"external list lacks columns {missing}")
    none = F.lit(None).cast("string")
    cols = {
        "nombre": strip_ws(F.col(name_col)),
        "precio_actual": F.col(price_col).cast("string"),
        "precio_original": none,
        "descuento": none,
        "valoracion": none,
        "plataforma": F.lit(platform),
        "fecha": format_scrape_time(F.current_timestamp()),
        "enlace": none,
    }
    return market.select(*[cols[c].alias(c) for c in RAW_COLUMNS])


def external_file_name(spark, platform: str) -> str:
    """Stamped raw-file name for an external ingest run."""
    stamp = spark.range(1).select(format_stamp(F.current_timestamp())).first()[0]
    return f"dataset_externo_{platform.lower()}_{stamp}.csv"


def write_external(spark, df: DataFrame, folder: str, platform: str) -> str:
    """Write the mapped lines as one stamped raw CSV file and return its path."""
    path = f"{folder.rstrip('/')}/{external_file_name(spark, platform)}"
    write_csv(df, path)
    return path
