"""Checks of single offers: suspicious lines, advertised discounts, fair prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.functions.specs import enrich_columns
from pricelens.operators.clean import CLEAN_LISTINGS_SQL, PARSED_LISTINGS_SQL, parse_listings
from pricelens.operators.skew import salted_lookup_join

# Letters of UTF-8 text that was read with a one-byte encoding, or lost in one.
BROKEN_TEXT = "\\uFFFD|[ÂÃ][\\u0080-\\u00BF]"
OUTLIER_TIMES = 10
DISCOUNT_DAYS = 30


# ---------------------------------------------------------------- quarantine

def flag_lines(raw: DataFrame, times: float = OUTLIER_TIMES) -> DataFrame:
    """Raw lines with ``motivos``, all reasons against each (none: an empty array).

    Reasons, in this order: ``sin_nombre``, ``sin_precio``, ``sin_fecha``
    (missing or unreadable), ``texto_roto`` (encoding damage in the title),
    ``precio_atipico`` (more than ``times`` the exact median price of the
    title's lines, or less than that part of it). Titles and prices are read
    as the cleaning job reads them; raw columns stay as they are.
    """
    parsed = parse_listings(raw).select("row_id", "nombre", "precio_actual_num", "fecha_extraccion")
    # An exact percentile keeps counts per price, so a title with much of the table costs no more than its prices.
    medians = parsed.filter("nombre is not null").groupBy("nombre").agg(F.percentile("precio_actual_num", F.lit(0.5)).alias("mediana"))
    # The line travels whole, as parsed columns have the names of raw ones.
    lines = parse_listings(raw.withColumn("linea", F.struct(*raw.columns))).select("linea", "row_id", "nombre", "precio_actual_num", "fecha_extraccion")
    named = salted_lookup_join(lines.filter("nombre is not null"), medians, ["nombre"])
    rest = lines.filter("nombre is null").withColumn("mediana", F.lit(None).cast("double"))
    price, median = F.col("precio_actual_num"), F.col("mediana")
    reasons = {
        "sin_nombre": F.col("nombre").isNull(),
        "sin_precio": price.isNull(),
        "sin_fecha": F.col("fecha_extraccion").isNull(),
        "texto_roto": F.col("nombre").rlike(BROKEN_TEXT),
        "precio_atipico": (price > median * times) | (price < median / times),
    }
    found = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in reasons.items()]))
    return named.unionByName(rest).select("linea.*", found.alias("motivos"))


def route_lines(spark: SparkSession, raw: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write every raw line to one of two tables under ``path``, in one pass.

    Returns both as written: the lines set aside, with ``motivos``, and all
    others unchanged, for the cleaning job.
    """
    flagged = flag_lines(raw)
    flagged.withColumn("tabla", F.when(F.size("motivos") > 0, "cuarentena").otherwise("aceptadas")).write.partitionBy("tabla").parquet(path)
    written = spark.read.schema(f"{_ddl(flagged)}, tabla string").parquet(path)
    aside, accepted = (written.filter(F.col("tabla") == t).drop("tabla") for t in ("cuarentena", "aceptadas"))
    return aside, accepted.drop("motivos")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


QUARANTINE_SQL = f"""
WITH p AS ({PARSED_LISTINGS_SQL}),
m AS (SELECT nombre, quantile_cont(precio_actual_num, 0.5) AS mediana FROM p WHERE nombre IS NOT NULL GROUP BY nombre),
r AS (
  SELECT row_id, file_name, line_no, list_filter([
      CASE WHEN nombre IS NULL THEN 'sin_nombre' END,
      CASE WHEN precio_actual_num IS NULL THEN 'sin_precio' END,
      CASE WHEN fecha_extraccion IS NULL THEN 'sin_fecha' END,
      CASE WHEN regexp_matches(nombre, '\\x{{FFFD}}|[ÂÃ][\\x{{80}}-\\x{{BF}}]') THEN 'texto_roto' END,
      CASE WHEN precio_actual_num > mediana * 10 OR precio_actual_num < mediana / 10 THEN 'precio_atipico' END
    ], lambda x: x IS NOT NULL) AS motivos
  FROM p LEFT JOIN m USING (nombre)
)
SELECT * FROM r WHERE len(motivos) > 0"""


# ------------------------------------------------------- advertised discounts

def discount_check(clean: DataFrame, days: int = DISCOUNT_DAYS) -> DataFrame:
    """Whether each crossed-out price was the lowest of the ``days`` days before.

    The lowest prices per title, platform and day come first, so the range
    of dates is a window over at most one row a day, however many rows a
    title has.
    """
    key = ["nombre", "plataforma"]
    day = F.to_date("fecha_extraccion")
    daily = clean.groupBy(*key, day.alias("dia_oferta")).agg(F.min("precio_actual_num").alias("minimo"))
    before = Window.partitionBy(*key).orderBy(F.datediff("dia_oferta", F.lit("1970-01-01"))).rangeBetween(-days, -1)
    lowest = daily.select(*key, "dia_oferta", F.min("minimo").over(before).alias("minimo_30d"))
    offers = clean.filter("precio_original_num > precio_actual_num").withColumn("dia_oferta", day)
    lowest_price, price = F.col("minimo_30d"), F.col("precio_actual_num")
    return salted_lookup_join(offers, lowest, [*key, "dia_oferta"]).select(
        "row_id", *key, "fecha_extraccion", "precio_actual_num", "precio_original_num", "minimo_30d",
        (F.try_divide(lowest_price - price, lowest_price) * 100).alias("rebaja_real_pct"),
        (F.col("precio_original_num") <= lowest_price).alias("veraz"),
    )


DISCOUNT_CHECK_SQL = f"""
WITH c AS (SELECT *, CAST(fecha_extraccion AS DATE) AS d FROM ({CLEAN_LISTINGS_SQL})),
m AS (
  SELECT a.row_id, min(b.precio_actual_num) AS minimo_30d
  FROM c a JOIN c b ON a.nombre = b.nombre AND a.plataforma = b.plataforma AND b.d BETWEEN a.d - 30 AND a.d - 1
  WHERE a.precio_original_num > a.precio_actual_num GROUP BY a.row_id
)
SELECT row_id, nombre, plataforma, fecha_extraccion, precio_actual_num, precio_original_num, minimo_30d,
       (minimo_30d - precio_actual_num) / nullif(minimo_30d, 0) * 100 AS rebaja_real_pct, precio_original_num <= minimo_30d AS veraz
FROM c LEFT JOIN m USING (row_id) WHERE precio_original_num > precio_actual_num"""


# ---------------------------------------------------------------- fair price

# Specs by which titles are compared, the most telling first. Each level adds one to those before.
PRICE_LEVELS = ("gpu", "cpu", "ram_gb", "almacenamiento_gb", "marca", "tamanio_pantalla")
# An estimate counts like this many titles when the next level takes it over.
PRIOR_TITLES = 2
# Without any other title there is nothing to learn from.
UNKNOWN_PRICE = 500.0
_MICRO = 1_000_000


def expected_prices(clean: DataFrame, levels: tuple[str, ...] = PRICE_LEVELS) -> DataFrame:
    """``nombre`` and ``precio_esperado``, learnt from the prices of other titles alone.

    A title's estimate starts from the mean of all others, and moves towards
    the mean of those that share more and more of its specs, the more there
    are. Means are of logarithms, kept as integers: so a title's own share is
    taken out exactly, and the order of sums does not matter.
    """
    log = F.when(F.col("precio_actual_num") > 0, F.round(F.log("precio_actual_num") * _MICRO).cast("long"))
    titles = clean.groupBy("nombre").agg(F.sum(log).alias("s"), F.count(log).alias("n"))
    own = F.when(F.col("n") > 0, F.floor(F.col("s") / F.col("n")).cast("long"))
    specs = {c: e for c, e in enrich_columns("nombre").items() if c in levels}
    titles = titles.select("nombre", own.alias("own"), *[e.alias(c) for c, e in specs.items()])
    out = titles.withColumn("estimate", F.log(F.lit(UNKNOWN_PRICE)) * _MICRO)
    for depth in range(len(levels) + 1):
        keys = {f"k{i}": F.coalesce(F.col(c).cast("string"), F.lit("")) for i, c in enumerate(levels[:depth])}
        group = titles.groupBy(*[e.alias(k) for k, e in keys.items()]).agg(F.sum("own").alias("total"), F.count("own").alias("titles"))
        out = out.withColumns(keys).join(group, list(keys)) if keys else out.join(F.broadcast(group))  # one row
        prior = PRIOR_TITLES if depth else 0
        others = F.col("titles") - F.col("own").isNotNull().cast("int")
        total = F.col("total") - F.coalesce("own", F.lit(0)) + F.col("estimate") * prior
        out = out.withColumn("estimate", F.when(others > 0, total / (others + prior)).otherwise(F.col("estimate"))).drop("total", "titles", *keys)
    return out.select("nombre", F.exp(F.col("estimate") / _MICRO).alias("precio_esperado"))


def fair_price(clean: DataFrame) -> DataFrame:
    """Each row with what its title should cost by its specs, and how far its price is from that in percent."""
    price, expected = F.col("precio_actual_num"), F.col("precio_esperado")
    return salted_lookup_join(clean, expected_prices(clean), ["nombre"]).select(
        "row_id", "nombre", "plataforma", "precio_actual_num", "precio_esperado", ((price - expected) / expected * 100).alias("desviacion_pct")
    )
