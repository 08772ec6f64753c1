"""Price index and platform gap on rows written by hand, exact medians against brute force."""

import datetime as dt
import random
import statistics

import pytest
from comparing import assert_same_rows, duck_for

from pricelens.operators.comparisons import PLATFORM_GAP_SQL, exact_medians, platform_gap, price_index
from pricelens.plans import queries as Q

SCHEMA = "producto_id long, nombre string, plataforma string, fecha_extraccion timestamp, precio_actual_num double"


def at(month, day, hour=9):
    return dt.datetime(2026, month, day, hour)


@pytest.mark.parametrize("width", [0.001, 0.7, 1000.0])
def test_exact_medians(spark, width):
    draw = random.Random(5)
    groups = {k: [round(draw.gauss(0, 3), draw.choice((0, 2))) for _ in range(n)] for k, n in enumerate((1, 2, 3, 50, 501))}
    rows = [(k, v) for k, values in groups.items() for v in [*values, None]] + [(99, None)]
    found = exact_medians(spark.createDataFrame(rows, "k int, v double"), ["k"], "v", width)
    assert {r.k: r.mediana for r in found.collect()} == pytest.approx({k: statistics.median(v) for k, v in groups.items()})


def test_price_index_compares_titles_with_themselves(spark):
    # Made-up offers. The second of March 2026 is a Monday.
    offers = [
        ("A", at(3, 2), 100.0), ("A", at(3, 8, 23), 120.0), ("A", at(3, 9), 88.0), ("A", at(3, 16), 132.0),
        ("B", at(3, 9), 5000.0), ("B", at(3, 16), 5000.0), ("C", at(3, 16), 1.0), ("C", at(3, 23), 0.0),
    ]
    rows = spark.createDataFrame([(0, n, "Fnac", t, p) for n, t, p in offers] + [(0, "A", "Amazon", at(3, 2), 7.0)], SCHEMA)
    found = {(r.plataforma, r.semana.day): (r.n_titulos, r.n_comparables, r.indice) for r in price_index(rows).collect()}
    assert found == {
        ("Fnac", 2): (1, 1, pytest.approx(100.0)),  # 110 against 88 and 132
        ("Fnac", 9): (2, 2, pytest.approx((88 / 121 + 1) * 50)),
        ("Fnac", 16): (3, 2, pytest.approx((132 / 99 + 1) * 50)),
        ("Amazon", 2): (1, 0, None),
    }


def test_platform_gap_counts_each_product_once(spark):
    # Made-up offers: product 1 is seen on three days, product 2 on one, product 3 on one platform alone.
    offers = [(1, "Fnac", at(3, d), 100.0) for d in (1, 2, 3)] + [(1, "Amazon", at(3, d), p) for d, p in ((1, 90.0), (2, 80.0), (3, 110.0))]
    offers += [(1, "Amazon", at(3, 1, 10), 95.0), (2, "Amazon", at(3, 1), 150.0), (2, "Fnac", at(3, 1, 20), 100.0), (2, "Fnac", at(3, 2), 1.0)]
    offers += [(3, "Fnac", at(3, 1), 5.0), (2, "Amazon", at(3, 2), 0.0)]
    found = platform_gap(spark.createDataFrame([(i, "x", p, t, c) for i, p, t, c in offers], SCHEMA)).collect()
    assert [tuple(r) for r in found] == [("Amazon", "Fnac", 4, 2, pytest.approx(20.0), 1, 1)]  # -10 and 50


def test_platform_gap_matches_sql(spark, small_dir):
    matched = Q.match_products(spark, small_dir, "precio_actual_num").checkpoint()
    duck = duck_for(small_dir)
    duck.register("matched", matched.toPandas())
    assert_same_rows(platform_gap(matched), duck, PLATFORM_GAP_SQL)
