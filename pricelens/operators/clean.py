"""Raw listing lines -> clean, typed, de-duplicated laptop listings.

The plan is one lazy DataFrame: per-row parsing (narrow, whole-stage
codegen), two filters, and a keep-last de-duplication written as a grouped
``max_by`` so that partial aggregation collapses hot keys on the map side
before the shuffle (one title may hold a large share of all rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from pricelens.functions.dates import date_parts, parse_scrape_time
from pricelens.functions.prices import discount_pct, parse_price_eu
from pricelens.functions.text import NOISE_TERMS, WHITESPACE, is_laptop, normalize_platform, safe_text
from pricelens.sources.tables import RAW_COLUMNS, conform_raw

KEY = ("nombre", "plataforma", "fecha_extraccion")

# Types of fixed size, which an aggregate can replace in place.
FIXED_SIZE = (NumericType, BooleanType, DateType, TimestampType)

CLEAN_COLUMNS = (
    "row_id", "file_name", "nombre", "precio_actual", "precio_original", "descuento", "valoracion",
    "plataforma", "fecha", "enlace", "precio_actual_num", "precio_original_num", "descuento_pct",
    "fecha_extraccion", "anio", "mes", "dia",
)


class SchemaError(ValueError):
    """A required column is missing."""


def require_columns(df: DataFrame, columns: Sequence[str], what: str = "table") -> None:
    """Fail on the driver, before any job runs, when a column is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise SchemaError(f"{what} lacks columns {missing}")


def parse_listings(raw: DataFrame, price_mode: str = "eu") -> DataFrame:
    """Per-row typing of raw lines: name, platform, prices, discount, time and its parts."""
    raw = conform_raw(raw)
    actual = parse_price_eu("precio_actual", price_mode)
    original = parse_price_eu("precio_original", price_mode)
    df = raw.select(
        *[c for c in raw.columns if c not in ("nombre", "plataforma")],
        safe_text("nombre").alias("nombre"),
        normalize_platform("plataforma").alias("plataforma"),
        actual.alias("precio_actual_num"),
        original.alias("precio_original_num"),
        parse_scrape_time("fecha").alias("fecha_extraccion"),
    )
    df = df.withColumn("descuento_pct", discount_pct("precio_actual_num", "precio_original_num"))
    return df.withColumns(date_parts("fecha_extraccion"))


def keep_last(df: DataFrame, keys: Sequence[str], order_col: str = "row_id", where: str | None = None) -> DataFrame:
    """Keep, per key, the row with the largest ``order_col``; null keys compare equal.

    Written as ``groupBy(keys).agg(max_by(struct(row), order_col))``: the
    partial aggregate keeps one row per key and map task, so a key holding a
    third of the table never reaches one reducer as a third of the table.
    With ``where`` (a boolean column) only rows where it is true compete and
    keys without such a row are dropped; the test runs inside the aggregate,
    once per row, instead of as a filter that Catalyst would push below an
    exchange (and evaluate there without sharing sub-expressions).
    Rows that hold nothing but numbers, flags and times beside the key are
    aggregated by hashing, which needs no sort of all rows in memory.
    """
    cols = [c for c in df.columns if c != where]
    rest = [c for c in cols if c not in keys]
    order = F.col(order_col) if where is None else F.when(F.col(where), F.col(order_col))
    if all(isinstance(df.schema[c].dataType, FIXED_SIZE) for c in rest):
        # All columns come from one row, as they follow the same order.
        kept = df.groupBy(*keys).agg(F.max(order).alias("_order"), *(F.max_by(c, order).alias(c) for c in rest if c != order_col))
        if where is not None:
            kept = kept.filter(F.col("_order").isNotNull())
        return kept.select(*(F.col("_order").alias(c) if c == order_col else c for c in cols))
    # The keys are beside the row already; sorted rows take as much memory as they are wide.
    packed = F.struct(*[F.col(c) for c in rest])
    kept = df.groupBy(*keys).agg(F.max_by(packed, order).alias("_kept"))
    if where is not None:
        kept = kept.filter(F.col("_kept").isNotNull())
    return kept.select(*[F.col(c) if c in keys else F.col("_kept").getField(c).alias(c) for c in cols])


def clean_listings(
    raw: DataFrame,
    noise_terms: Sequence[str] = NOISE_TERMS,
    price_mode: str = "eu",
    observation: Observation | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Clean listing rows: typed, valid, laptops only, last line per (title, platform, time).

    With an ``Observation`` the counts of rows read, valid, laptops and kept
    are gathered during whatever action consumes the result (no extra pass).
    ``columns`` limits the output (row_id and the key are always kept): the
    keep-last aggregate carries whole rows through its shuffle, and Catalyst
    cannot prune fields inside it, so callers name what they read.
    """
    parsed = parse_listings(raw, price_mode)
    if observation is not None:
        parsed = parsed.withColumn(
            "_valid", F.col("nombre").isNotNull() & F.col("precio_actual_num").isNotNull() & F.col("fecha_extraccion").isNotNull()
        ).withColumn("_laptop", F.col("_valid") & is_laptop("nombre", noise_terms))
        parsed = parsed.observe(
            observation,
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(F.col("_valid")).alias("rows_valid"),
            F.count_if(F.col("_laptop")).alias("rows_laptop"),
        ).drop("_valid", "_laptop")
    ok = (
        F.col("nombre").isNotNull() & F.col("precio_actual_num").isNotNull() & F.col("fecha_extraccion").isNotNull()
        & is_laptop("nombre", noise_terms)
    )
    wanted = CLEAN_COLUMNS if columns is None else [c for c in CLEAN_COLUMNS if c in set(columns) | {"row_id", *KEY}]
    parts = {name: part for name, part in date_parts("fecha_extraccion").items() if name in wanted}
    kept = keep_last(parsed.select(*(c for c in wanted if c not in parts), ok.alias("_ok")), KEY, where="_ok").withColumns(parts)
    require_columns(kept, wanted, "clean listings")
    return kept.select(*wanted)


def dedup_raw(raw: DataFrame) -> DataFrame:
    """Raw lines as stored, keeping the largest row_id per (nombre, plataforma, fecha) text key."""
    return keep_last(raw, ("nombre", "plataforma", "fecha"))


def etl_audit(raw: DataFrame, noise_terms: Sequence[str] = NOISE_TERMS) -> DataFrame:
    """Per raw file: lines read, valid, laptops, written after in-file keep-last, and filtered.

    Two aggregations: per (file, key) then per file; both partially aggregate
    before their shuffle.
    """
    parsed = parse_listings(raw)
    valid = F.col("nombre").isNotNull() & F.col("precio_actual_num").isNotNull() & F.col("fecha_extraccion").isNotNull()
    flagged = parsed.select(
        "file_name",
        *KEY,
        valid.alias("valid"),
        (valid & is_laptop("nombre", noise_terms)).alias("laptop"),
    )
    per_key = flagged.groupBy("file_name", *KEY, "valid", "laptop").agg(F.count(F.lit(1)).alias("n"))
    per_file = per_key.groupBy("file_name").agg(
        F.sum("n").alias("rows_in"),
        F.sum(F.when(F.col("valid"), F.col("n")).otherwise(0)).alias("rows_valid"),
        F.sum(F.when(F.col("laptop"), F.col("n")).otherwise(0)).alias("rows_laptop"),
        F.count_if(F.col("laptop")).alias("rows_out"),
    )
    return per_file.select(
        "file_name",
        F.col("rows_in").cast("long"),
        F.col("rows_valid").cast("long"),
        F.col("rows_laptop").cast("long"),
        F.col("rows_out").cast("long"),
        (F.col("rows_in") - F.col("rows_out")).cast("long").alias("rows_filtered"),
    )


def write_processed(clean: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write clean rows partitioned by snapshot date, after checking the final columns."""
    require_columns(clean, CLEAN_COLUMNS, "processed table")
    (
        clean.withColumn("snapshot_date", F.to_date("fecha_extraccion"))
        .hint("rebalance", F.col("snapshot_date"))
        .write.mode(mode)
        .partitionBy("snapshot_date")
        .parquet(path)
    )


# ------------------------------------------------------------------ SQL form
# The same cleaning stated in DuckDB SQL over a ``listing_raw`` view; tests
# compare the DataFrame plan with it.

def _re2_class(chars: str) -> str:
    return "[" + "".join(f"\\x{{{ord(c):x}}}" for c in chars) + "]"


_WS = _re2_class(WHITESPACE)


def sql_strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def sql_parse_price(expr: str) -> str:
    t = sql_strip(expr)
    run = f"regexp_extract({t}, '[0-9.,]+', 0)"
    num = f"replace(replace({run}, '.', ''), ',', '.')"
    return (
        f"(CASE WHEN {t} IS NULL OR {t} = '' OR lower({t}) = 'nan' OR NOT regexp_full_match({num}, '[0-9]+\\.?[0-9]*|\\.[0-9]+') "
        f"THEN NULL ELSE TRY_CAST({num} AS DOUBLE) END)"
    )


def sql_platform(expr: str) -> str:
    s = sql_strip(expr)
    t = f"lower({s})"
    return (
        f"(CASE WHEN {expr} IS NULL THEN 'Desconocida' WHEN contains({t}, 'amazon') THEN 'Amazon' "
        f"WHEN contains({t}, 'pccomponentes') THEN 'PcComponentes' WHEN contains({t}, 'mediamarkt') THEN 'MediaMarkt' "
        f"WHEN contains({t}, 'elcorteingles') OR contains({t}, 'el corte ingles') THEN 'ElCorteIngles' "
        f"WHEN {s} = '' THEN 'Desconocida' ELSE {s} END)"
    )


def sql_scrape_time(expr: str) -> str:
    t = sql_strip(expr)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({t}, '%Y-%m-%d %H:%M') END)"
    )


def sql_is_laptop(expr: str, terms: Sequence[str] = NOISE_TERMS) -> str:
    hits = " OR ".join(f"contains(lower({expr}), '{t}')" for t in terms)
    return f"({expr} IS NULL OR NOT ({hits}))"


PARSED_LISTINGS_SQL = f"""
SELECT row_id, file_name, line_no,
       nullif({sql_strip('nombre')}, '') AS nombre,
       precio_actual, precio_original, descuento, valoracion,
       plataforma AS plataforma_raw,
       {sql_platform('plataforma')} AS plataforma,
       fecha, enlace,
       {sql_parse_price('precio_actual')} AS precio_actual_num,
       {sql_parse_price('precio_original')} AS precio_original_num,
       {sql_scrape_time('fecha')} AS fecha_extraccion
FROM listing_raw
"""

CLEAN_LISTINGS_SQL = f"""
WITH p AS ({PARSED_LISTINGS_SQL}),
d AS (
  SELECT *,
    CASE WHEN precio_actual_num IS NULL OR precio_original_num IS NULL OR precio_original_num <= 0
              OR precio_original_num < precio_actual_num THEN NULL
         ELSE round((precio_original_num - precio_actual_num) / precio_original_num * 100, 2) END AS descuento_pct
  FROM p
  WHERE nombre IS NOT NULL AND precio_actual_num IS NOT NULL AND fecha_extraccion IS NOT NULL
    AND {sql_is_laptop('nombre')}
)
SELECT row_id, file_name, nombre, precio_actual, precio_original, descuento, valoracion, plataforma, fecha, enlace,
       precio_actual_num, precio_original_num, descuento_pct, fecha_extraccion,
       CAST(year(fecha_extraccion) AS INTEGER) AS anio, CAST(month(fecha_extraccion) AS INTEGER) AS mes,
       CAST(day(fecha_extraccion) AS INTEGER) AS dia
FROM d
QUALIFY row_number() OVER (PARTITION BY nombre, plataforma, fecha_extraccion ORDER BY row_id DESC) = 1
"""

ETL_AUDIT_SQL = f"""
WITH p AS ({PARSED_LISTINGS_SQL}),
f AS (
  SELECT file_name, nombre, plataforma, fecha_extraccion,
         (nombre IS NOT NULL AND precio_actual_num IS NOT NULL AND fecha_extraccion IS NOT NULL) AS valid,
         (nombre IS NOT NULL AND precio_actual_num IS NOT NULL AND fecha_extraccion IS NOT NULL AND {sql_is_laptop('nombre')}) AS laptop
  FROM p
)
SELECT file_name, count(*) AS rows_in, count(*) FILTER (WHERE valid) AS rows_valid,
       count(*) FILTER (WHERE laptop) AS rows_laptop,
       (SELECT count(*) FROM (SELECT DISTINCT nombre, plataforma, fecha_extraccion FROM f g WHERE g.laptop AND g.file_name = f0.file_name)) AS rows_out,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT nombre, plataforma, fecha_extraccion FROM f g WHERE g.laptop AND g.file_name = f0.file_name)) AS rows_filtered
FROM f f0 GROUP BY file_name
"""
