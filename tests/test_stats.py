from pyspark.sql import functions as F

from pricelens.operators.stats import platform_price_rank_test


def test_rank_test_of_millions_of_prices(spark):
    # Made-up prices: each platform has every price from 0 to 9 equally often, so neither is cheaper.
    n = 2_500_000
    rows = spark.range(2 * n).select(F.when(F.col("id") < n, "A").otherwise("B").alias("plataforma"), (F.col("id") % 10).cast("double").alias("precio_actual_num"))
    (found,) = platform_price_rank_test(rows).collect()
    assert (found.n_a, found.n_b, found.u_a, found.u_b, found.z) == (n, n, n * n / 2, n * n / 2, 0.0)
