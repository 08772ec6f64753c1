"""Dashboard figures, filters and texts on rows written by hand."""

import datetime as dt

import pytest

from pricelens.operators import analytics as A


def at(day, hour=9):
    return dt.datetime(2026, 3, day, hour)


COLUMNS = {
    "row_id": "long", "producto_id": "long", "nombre": "string", "plataforma": "string", "fecha_extraccion": "timestamp",
    "precio_actual_num": "double", "descuento_pct": "double", "marca": "string", "ram_gb": "int", "cpu": "string",
}
LONG_NAME = "Portátil de nombre muy largo que no cabe en una tarjeta"
# Made-up rows.
ROWS = [
    (1, 0, LONG_NAME, "Amazon", at(1), 100.0, None, "HP", 8, "Intel Core i5-1235U"),
    (2, 0, LONG_NAME, "Fnac", at(1), 120.0, 10.0, "HP", 8, "Intel Core i5-1235U"),
    (3, 0, LONG_NAME, "Amazon", at(2), 300.0, None, "HP", 8, "Intel Core i5-1235U"),
    (4, 0, LONG_NAME, "Amazon", at(3), 200.0, 25.5, "HP", 8, "Intel Core i5-1235U"),
    (5, 1, "Portátil B", "Amazon", at(1), 50.0, None, "Acer", 16, "Intel Core i7-1255U"),
    (6, 1, "Portátil B", "Amazon", at(1, 10), 60.0, None, "Acer", 16, "Intel Core i7-1255U"),
    (7, 2, "Portátil C", "Fnac", at(1), 70.0, 0.0, None, None, None),
]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, ", ".join(f"{c} {t}" for c, t in COLUMNS.items())).checkpoint()


def ids(df):
    return sorted(r.row_id for r in df.collect())


def test_empty_selections_filter_nothing(rows):
    assert ids(A.facet_filter(rows)) == [1, 2, 3, 4, 5, 6, 7]
    assert ids(A.facet_filter(rows, platforms=["Fnac"])) == [2, 7]
    assert ids(A.facet_filter(rows, ["Amazon"], ["HP", "Acer"], [16])) == [5, 6]


def test_facet_options_in_order(rows):
    found = [tuple(r) for r in A.facet_options(rows).orderBy("facet", "pos").collect()]
    assert found == [
        ("marca", "Acer", "Acer", 0), ("marca", "HP", "HP", 1), ("plataforma", "Amazon", "Amazon", 0), ("plataforma", "Fnac", "Fnac", 1),
        ("ram_gb", "8", "8 GB", 0), ("ram_gb", "16", "16 GB", 1),
    ]


def test_ram_price_points_cut_the_name(rows):
    found = {r.row_id: r for r in A.ram_price_points(rows).collect()}
    assert sorted(found) == [1, 2, 3, 4, 5, 6]
    assert found[1].nombre_corto == LONG_NAME[:40] and (found[5].ram_gb, found[5].precio_actual_num) == (16, 50.0)


def test_cpu_families(rows):
    found = A.cpu_families(rows).collect()
    assert [(r.cantidad, r.precio_medio) for r in found] == [(2, 55.0), (4, 180.0)]
    assert [r.cantidad for r in A.cpu_families(rows, 1).collect()] == [4]


def test_benchmark_by_ram_needs_both_markets(spark, rows):
    benchmark = spark.createDataFrame([(8, 10.0), (8, 20.0), (8, None), (32, 5.0), (None, 7.0)], "ram_gb int, precio_eur double")
    (found,) = A.benchmark_by_ram(rows, benchmark).collect()
    assert (found.ram_gb, found.precio_medio_mercado, found.precio_medio_benchmark) == (8, 180.0, 15.0)


def test_spec_coverage(rows):
    found = {r.columna: (r.con_valor, r.total, r.pct, r.suficiente) for r in A.spec_coverage(rows, ("marca", "descuento_pct")).collect()}
    assert found == {"marca": (6, 7, 85.7, True), "descuento_pct": (3, 7, 42.9, False)}
    assert [tuple(r)[1:] for r in A.spec_coverage(rows.limit(0), ("marca",)).collect()] == [(0, 0, None, False)]
