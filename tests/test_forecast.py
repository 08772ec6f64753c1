"""Forecasts: what they may know, which price they lean on, and how far off they are."""

import datetime as dt
import math
import random
import statistics

from pricelens.operators.forecast import coming_prices, newest_share, backtest

SCHEMA = "row_id long, nombre string, plataforma string, fecha_extraccion timestamp, precio_actual_num double"
START = dt.datetime(2026, 3, 1, 9)


def offers(spark, prices):
    """Made-up offers, one a day for each title."""
    rows = [(n, p) for n, title in prices.items() for p in enumerate(title)]
    return spark.createDataFrame([(i, n, "Fnac", START + dt.timedelta(days=d), p) for i, (n, (d, p)) in enumerate(rows)], SCHEMA)


def swinging(draw, days=40):
    return [100 * math.exp(draw.gauss(0, 0.1)) for _ in range(days)]


def wandering(draw, days=40):
    price, out = 100.0, []
    for _ in range(days):
        price *= math.exp(draw.gauss(0, 0.1))
        out.append(price)
    return out


def test_leans_on_the_price_that_forecast_best(spark):
    draw = random.Random(3)
    assert newest_share(offers(spark, {f"t{i}": swinging(draw) for i in range(20)}), 5).first().share == 0.0
    assert newest_share(offers(spark, {f"t{i}": wandering(draw) for i in range(20)}), 5).first().share >= 0.75


def test_held_back_prices_change_no_forecast(spark):
    draw = random.Random(4)
    prices = {f"t{i}": swinging(draw) for i in range(5)} | {"free": [0.0] * 40}
    other = {n: p[:30] + [q * 7 + 1 for q in p[30:]] for n, p in prices.items()}
    found, again = ({r.row_id: (r.ultimo_precio, r.precio_previsto) for r in backtest(offers(spark, p), 10).collect()} for p in (prices, other))
    assert found == again and len(found) == 60
    assert all(forecast > 0 for _, forecast in found.values())


def test_few_rows(spark):
    assert backtest(offers(spark, {}), 10).collect() == []
    assert backtest(offers(spark, {"a": [5.0]}), 10).collect() == []
    (coming,) = coming_prices(offers(spark, {"a": [5.0]}), 10).collect()
    assert (coming.desde, coming.hasta) == (dt.date(2026, 3, 2), dt.date(2026, 3, 11))
    assert math.isclose(coming.precio_previsto, 5.0)
