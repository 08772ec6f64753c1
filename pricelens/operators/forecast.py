"""Forecasts of what an offer will cost, from its earlier prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.operators.price_checks import UNKNOWN_PRICE
from pricelens.operators.skew import salted_lookup_join

OFFER = ["nombre", "plataforma"]
HORIZON_DAYS = 28
# How much the newest price counts beside the usual one; the past decides which.
NEWEST_SHARES = (0.0, 0.25, 0.5, 0.75, 1.0)
_MICRO = 1_000_000


def split_newest(clean: DataFrame, days: int) -> tuple[DataFrame, DataFrame]:
    """Rows dated up to ``days`` days before the last date, and the later ones."""
    cut = clean.agg(F.date_sub(F.max(F.to_date("fecha_extraccion")), days).alias("cut"))  # one row
    dated = clean.join(F.broadcast(cut))
    known = F.to_date("fecha_extraccion") <= F.col("cut")
    return dated.filter(known).drop("cut"), dated.filter(~known).drop("cut")


def offer_prices(known: DataFrame) -> DataFrame:
    """Per title and platform the newest price, and ``usual`` and ``newest`` among those above zero."""
    price, time = F.col("precio_actual_num"), F.col("fecha_extraccion")
    paid = F.when(price > 0, price)
    return known.groupBy(*OFFER).agg(
        F.max_by(price, time).alias("ultimo_precio"), F.percentile(paid, F.lit(0.5)).alias("usual"), F.max_by(paid, F.when(price > 0, time)).alias("newest")
    )


def blended(share: Column | float) -> Column:
    """The forecast; an offer that was never above zero is taken for an average one."""
    log = F.log("usual") * (1 - share) + F.log("newest") * share
    return F.coalesce(F.exp(log), F.lit(UNKNOWN_PRICE))


def newest_share(known: DataFrame, days: int) -> DataFrame:
    """One row with ``share``: the weight of the newest price that would have forecast the last ``days`` known days best.

    Prices that wander call for the newest one, prices that swing around a
    level for the usual one. Errors are summed as integers, so the order of
    rows does not matter.
    """
    earlier, later = split_newest(known, days)
    tried = salted_lookup_join(later.filter("precio_actual_num > 0"), offer_prices(earlier).filter("usual is not null"), OFFER)
    errors = [F.sum(F.round(F.abs(F.log(F.col("precio_actual_num") / blended(s))) * _MICRO).cast("long")).alias(f"e{i}") for i, s in enumerate(NEWEST_SHARES)]
    best = F.array_min(F.array(*[F.struct(F.coalesce(f"e{i}", F.lit(0)).alias("error"), F.lit(s).alias("share")) for i, s in enumerate(NEWEST_SHARES)]))
    return tried.agg(*errors).select(best["share"].alias("share"))


def offer_forecasts(known: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """Per title and platform its newest price and ``precio_previsto``, for each of the next ``days`` days."""
    prices = offer_prices(known).join(F.broadcast(newest_share(known, days)))
    return prices.select(*OFFER, "ultimo_precio", blended(F.col("share")).alias("precio_previsto"))


def backtest(clean: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """Rows of the newest ``days`` days beside what was forecast for them from earlier rows alone."""
    known, later = split_newest(clean, days)
    return salted_lookup_join(later, offer_forecasts(known, days), OFFER).select(
        "row_id", *OFFER, "fecha_extraccion", "precio_actual_num", "ultimo_precio", "precio_previsto"
    )


def coming_prices(clean: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """Per title and platform the forecast that holds from ``desde`` to ``hasta``, the ``days`` days after the last date."""
    last = clean.agg(F.max(F.to_date("fecha_extraccion")).alias("last"))  # one row
    return offer_forecasts(clean, days).join(F.broadcast(last)).select(
        *OFFER, F.date_add("last", 1).alias("desde"), F.date_add("last", days).alias("hasta"), "ultimo_precio", "precio_previsto"
    )
