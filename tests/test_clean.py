import datetime as dt

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from pricelens.functions.prices import discount_pct, format_price_eu, parse_price_eu
from pricelens.functions.text import normalize_platform
from pricelens.operators.clean import CLEAN_LISTINGS_SQL, ETL_AUDIT_SQL, clean_listings, dedup_raw, etl_audit, keep_last
from pricelens.plans import queries
from pricelens.sources.tables import read_listing_raw

from comparing import assert_same_rows


def test_price_edge_cases(spark):
    cases = [
        ("1.299,99€", 1299.99), ("1.299€", 1299.0), ("1299.99", 129999.0), ("1149,.00", 1149.0),
        ("1,2,3", None), (".", None), ("abc", None), ("", None), ("nan", None), (" NaN ", None),
        ("899,-", 899.0), (",99", 0.99), ("Precio de venta 1.199 €", 1199.0), (None, None),
    ]
    df = spark.createDataFrame(cases, "t string, want double")
    got = df.select("want", parse_price_eu("t").alias("got")).collect()
    for r in got:
        assert r.got == r.want


def test_price_auto_mode(spark):
    df = spark.createDataFrame([("1299.99",), ("1.299",), ("1.299,50",)], "t string")
    got = [r[0] for r in df.select(parse_price_eu("t", mode="auto")).collect()]
    assert got == [1299.99, 1299.0, 1299.5]


def test_discount_rules(spark):
    df = spark.createDataFrame(
        [(100.0, 100.0, 0.0), (100.0, 90.0, None), (0.0, 0.0, None), (None, 5.0, None), (60.9, 71.9, 15.3), (179.0, 219.0, 18.26)],
        "a double, o double, want double",
    )
    for r in df.select("want", discount_pct("a", "o").alias("got")).collect():
        assert r.got == r.want


def test_platform_golden(spark):
    cases = [
        (" Amazon.es ", "Amazon"), ("PCCOMPONENTES", "PcComponentes"), ("mediamarkt", "MediaMarkt"),
        ("El Corte Ingles", "ElCorteIngles"), ("El Corte Inglés", "El Corte Inglés"), ("Fnac", "Fnac"),
        ("  ", "Desconocida"), (None, "Desconocida"), ("nan", "nan"),
    ]
    df = spark.createDataFrame(cases, "p string, want string")
    for r in df.select("want", normalize_platform("p").alias("got")).collect():
        assert r.got == r.want


def test_format_round_trip(spark):
    df = spark.createDataFrame([(1199.0,), (0.5,), (1234567.89,), (None,)], "x double")
    out = df.select("x", format_price_eu("x").alias("t")).select("x", "t", parse_price_eu("t").alias("back")).collect()
    assert [r.t for r in out] == ["1199,00€", "0,50€", "1234567,89€", ""]
    for r in out:
        if r.x is not None:
            assert round(r.back * 100) == round(r.x * 100)


def test_clean_matches_sql(spark, sf_dir, duck):
    clean = clean_listings(read_listing_raw(spark, sf_dir))
    assert_same_rows(clean, duck, CLEAN_LISTINGS_SQL)


def test_clean_observation_counts(spark, sf_dir):
    obs = Observation("clean")
    clean = clean_listings(read_listing_raw(spark, sf_dir), observation=obs)
    kept = clean.count()
    m = obs.get
    assert m["rows_read"] == read_listing_raw(spark, sf_dir).count()
    assert m["rows_read"] >= m["rows_valid"] >= m["rows_laptop"] >= kept > 0


def test_etl_audit_matches_sql(spark, sf_dir, duck):
    assert_same_rows(etl_audit(read_listing_raw(spark, sf_dir)), duck, ETL_AUDIT_SQL)


def test_dedup_is_idempotent_and_keeps_null_keys(spark):
    rows = [
        (1, "a", "P", "t"), (2, "a", "P", "t"), (3, None, "P", "t"), (4, None, "P", "t"), (5, "a", None, "t"), (6, "a", "P", "u"),
    ]
    df = spark.createDataFrame(rows, "row_id long, nombre string, plataforma string, fecha string")
    once = dedup_raw(df)
    assert sorted(r.row_id for r in once.collect()) == [2, 4, 5, 6]
    assert sorted(r.row_id for r in dedup_raw(once).collect()) == [2, 4, 5, 6]


def test_clean_on_golden_rows(spark):
    # Made-up rows in the shape of one shop's output file.
    rows = [
        (1, "f.csv", "Monitor Tejón 24", "Precio de venta 105,50 €", "Precio original 120 €", "ElCorteIngles", "2026-03-09 08:15"),
        (2, "f.csv", "Portátil Tejón Lite 14\" 16GB 512GB", "Precio de venta 655 €", "Precio original 720 €", "ElCorteIngles", "2026-03-09 08:15"),
        (3, "f.csv", "Portátil Tejón Lite 14\" 16GB 512GB", "Precio de venta 645 €", "Precio original 720 €", "ElCorteIngles", "2026-03-09 08:15"),
        (4, "f.csv", "  ", "Precio de venta 655 €", None, "ElCorteIngles", "2026-03-09 08:15"),
        (5, "f.csv", "Portátil Lince 15", "Agotado", None, "ElCorteIngles", "2026-03-09 08:15"),
        (6, "f.csv", "Portátil Lince 15", "930 €", None, "ElCorteIngles", "2026-02-30 08:15"),
    ]
    df = spark.createDataFrame(rows, "row_id long, file_name string, nombre string, precio_actual string, precio_original string, plataforma string, fecha string")
    out = clean_listings(df).collect()
    assert [r.row_id for r in out] == [3]
    r = out[0]
    assert (r.precio_actual_num, r.precio_original_num, r.descuento_pct) == (645.0, 720.0, 10.42)
    assert r.fecha_extraccion == dt.datetime(2026, 3, 9, 8, 15) and (r.anio, r.mes, r.dia) == (2026, 3, 9)
    assert r.enlace is None


def test_keep_last_skips_invalid_last_line(spark):
    # Made-up rows: the last line of a key has an unreadable price, so the
    # earlier valid line of that key is the one kept.
    rows = [
        (1, "f.csv", "Portátil HP 15 8GB", "499 €", "Amazon", "2026-04-20 10:00"),
        (2, "f.csv", "Portátil HP 15 8GB", "Agotado", "Amazon", "2026-04-20 10:00"),
        (3, "f.csv", "Portátil HP 15 8GB", None, "Amazon", "2026-04-21 10:00"),
        (4, "f.csv", "Tablet HP 10", "199 €", "Amazon", "2026-04-20 10:00"),
    ]
    df = spark.createDataFrame(rows, "row_id long, file_name string, nombre string, precio_actual string, plataforma string, fecha string")
    out = clean_listings(df).collect()
    assert [(r.row_id, r.precio_actual_num) for r in out] == [(1, 499.0)]


def test_spread_scan_keeps_rows(spark, small_dir):
    from pricelens.sources.tables import read_table, spread_scan

    scan = read_table(spark, small_dir, "listing_raw")
    spread = spread_scan(scan, "row_id", min_partitions=4)
    assert spread.rdd.getNumPartitions() >= 4
    assert sorted(r.row_id for r in spread.select("row_id").collect()) == sorted(r.row_id for r in scan.select("row_id").collect())
    # A scan that already has enough splits is returned unchanged.
    assert spread_scan(scan, "row_id", min_partitions=1) is scan


def test_without_noise_terms_every_title_stays(spark):
    from pricelens.functions.text import is_laptop

    titles = spark.createDataFrame([("Monitor 27",), (None,), ("",)], "nombre string")
    assert [r[0] for r in titles.select(is_laptop("nombre", ())).collect()] == [True, True, True]


def test_keys_are_not_carried_twice(spark):
    rows = spark.createDataFrame([("a", 1, 5), ("a", 2, 6), (None, 3, 7)], "nombre string, row_id long, precio int")
    kept = keep_last(rows, ["nombre"])
    assert kept.columns == rows.columns and sorted(map(tuple, kept.collect()), key=str) == [("a", 2, 6), (None, 3, 7)]
    assert "struct(nombre" not in kept._jdf.queryExecution().analyzed().toString()


def test_narrow_rows_are_kept_without_a_sort(spark):
    # Made-up prices: the last line of a key wins, unless it is not valid.
    rows = [(1, "a", 5.0, True), (2, "a", 4.0, True), (3, "a", None, False), (4, "b", None, True), (5, "c", 1.0, False)]
    df = spark.createDataFrame(rows, "row_id long, nombre string, precio double, ok boolean")
    kept = keep_last(df, ["nombre"], where="ok")
    assert "SortAggregate" not in kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, kept.collect())) == [(2, "a", 4.0), (4, "b", None)]


@pytest.mark.parametrize("query", ["format_price_eu", "discount_label"])
def test_clean_rows_hold_only_what_is_read(spark, small_dir, query):
    plan = getattr(queries, query)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "max_by" in plan or "max(" in plan
    assert "SortAggregate" not in plan
