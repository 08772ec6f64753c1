"""Matching through rare tokens, for catalogues too large to compare every compatible pair.

Two titles of one product nearly always share a rare word, such as the model
number. So only titles are scored of which one holds one of the ``k`` least
frequent tokens of the other. The loss is measured against exact matching by
``blocking_recall``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.similarity import token_set

RARE_TOKENS = 4


def rarest(held: DataFrame, ids: list[str], k: int) -> DataFrame:
    """Per ``ids`` of ``held`` (one row for each distinct ``token``) its ``k`` least frequent tokens, ``rare``; ties by code point."""
    counts = held.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    tokens = held.join(counts, "token").groupBy(*ids).agg(F.sort_array(F.collect_list(F.struct("n", "token"))).alias("t"))
    return tokens.select(*ids, F.slice("t.token", 1, k).alias("rare"))


def with_rare_tokens(units: DataFrame, k: int = RARE_TOKENS) -> DataFrame:
    """``units`` with their ``k`` least frequent tokens as ``rare``, empty for a title without tokens."""
    held = units.select("unit", F.explode("tset").alias("token")).checkpoint()
    found = units.join(rarest(held, ["unit"], k), "unit", "left")
    return found.withColumn("rare", F.coalesce("rare", F.array().cast("array<string>")))


def _first_hit(rare: str, tokens: str) -> Column:
    """How many of the ``rare`` tokens are needed until one is among ``tokens``; null if none is."""
    return F.array_min(F.transform(F.array_intersect(rare, tokens), lambda t: F.array_position(F.col(rare), t)))


def blocking_recall(entries: DataFrame, edges: DataFrame, k_max: int = 3) -> DataFrame:
    """Share of exact ``edges`` that ``k`` = 1 to ``k_max`` rare tokens find, and the look-ups it takes, by kind of pair.

    ``entries`` holds ``nombre``, ``plataforma`` and the normalised title
    ``norm``. Look-ups are counted from token frequencies; no pair is listed.
    """
    ids = ["nombre", "plataforma"]
    tokens = entries.select(*ids, token_set(F.col("norm")).alias("tokens")).checkpoint()
    held = tokens.select(*ids, F.explode("tokens").alias("token"))
    rare = rarest(held, ids, k_max).checkpoint()

    on_platform = held.groupBy("token", "plataforma").agg(F.count(F.lit(1)).alias("here"))
    everywhere = on_platform.groupBy("token").agg(F.sum("here").alias("all"))
    asked = rare.select("plataforma", F.posexplode("rare").alias("place", "token")).groupBy("place", "token", "plataforma").agg(F.count(F.lit(1)).alias("askers"))
    met = asked.join(on_platform, ["token", "plataforma"]).join(everywhere, "token")
    kinds = F.array(F.struct(F.lit(True).alias("same_platform"), (F.col("here") - 1).alias("n")), F.struct(F.lit(False).alias("same_platform"), (F.col("all") - F.col("here")).alias("n")))
    lookups = met.select((F.col("place") + 1).alias("needs"), "askers", F.explode(kinds).alias("kind")).groupBy("needs", "kind.same_platform").agg(F.sum(F.col("askers") * F.col("kind.n")).alias("lookups"))

    both = tokens.join(rare, ids, "left")
    pairs = edges.select("nombre_a", "plataforma_a", "nombre_b", "plataforma_b", "same_platform")
    for end in ("a", "b"):
        pairs = pairs.join(both.select(*(F.col(c).alias(f"{c}_{end}") for c in both.columns)), [f"{c}_{end}" for c in ids])
    needs = F.least(_first_hit("rare_a", "tokens_b"), _first_hit("rare_b", "tokens_a")).cast("int")
    found = pairs.groupBy("same_platform", needs.alias("needs")).agg(F.count(F.lit(1)).alias("edges"))

    spark = entries.sparkSession
    grid = spark.range(1, k_max + 1).select(F.col("id").cast("int").alias("k"), F.explode(F.array(F.lit(True), F.lit(False))).alias("same_platform"))
    counted = found.select("same_platform", "needs", "edges", F.lit(0).alias("lookups")).unionByName(lookups.select("same_platform", "needs", F.lit(0).alias("edges"), "lookups"))
    reached = F.coalesce(F.col("needs") <= F.col("k"), F.lit(False))
    # A handful of rows for each k.
    sums = grid.join(counted, "same_platform", "left").groupBy("k", "same_platform").agg(
        F.coalesce(F.sum("edges"), F.lit(0)).alias("n_edges"),
        F.coalesce(F.sum(F.when(reached, F.col("edges"))), F.lit(0)).alias("n_found"),
        F.coalesce(F.sum(F.when(reached, F.col("lookups"))), F.lit(0)).alias("n_lookups"),
    )
    return sums.select("k", "same_platform", "n_edges", "n_found", F.try_divide("n_found", "n_edges").alias("recall"), "n_lookups")
