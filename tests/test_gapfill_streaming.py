"""Gap fill and the incremental streaming clean on small made-up rows."""

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F

from pricelens.operators.clean import clean_listings
from pricelens.operators.gapfill import gap_fill, with_real_rows

RAW_COLS = "row_id long, file_name string, nombre string, precio_actual string, precio_original string, plataforma string, fecha string"


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_COLS)


def test_gap_fill_rules(spark):
    # Made-up listing lines: one product seen on days 1, 4 (newest real file) and a simulated leftover file.
    rows = [
        (1, "precios_portatiles_20260301_0900.csv", "Portátil A", "100,00 €", "150,00 €", "Amazon", "2026-03-01 09:00"),
        (2, "precios_portatiles_20260304_0900.csv", "Portátil A", "130,00 €", "120,00 €", "Amazon", "2026-03-04 09:00"),
        (3, "precios_portatiles_20260304_0900.csv", "Portátil B", "500,00 €", None, "Fnac", "2026-03-04 09:00"),
        (4, "precios_portatiles_20260305_0000.csv", "Portátil C", "50,00 €", None, "Fnac", "2026-03-05 09:00"),
    ]
    clean = clean_listings(_raw(spark, rows))
    out = gap_fill(clean).collect()
    cells = {(r.nombre, r.fecha_extraccion.date()) for r in out}
    days = [dt.date(2026, 3, d) for d in range(1, 6)]
    assert cells == {("Portátil A", d) for d in days if d.day not in (1, 4)} | {("Portátil B", d) for d in days if d.day != 4}
    for r in out:
        base = 130.0 if r.nombre == "Portátil A" else 500.0
        assert round(base * 0.85, 2) <= r.precio_actual_num <= round(base * 1.10, 2)
        assert r.es_simulado and r.fecha_extraccion.hour == 0
        assert r.precio_actual == f"{r.precio_actual_num:.2f}".replace(".", ",") + "€"
        if r.precio_original_num is not None and r.precio_original_num > r.precio_actual_num:
            assert r.descuento_pct == round((r.precio_original_num - r.precio_actual_num) / r.precio_original_num * 100, 2)
            assert r.descuento == f"-{int(r.descuento_pct)}%"
        else:
            assert r.descuento_pct is None and r.descuento == ""
    a = {r.fecha_extraccion.day: r.precio_actual_num for r in out if r.nombre == "Portátil A"}
    assert a[2] == 110.5 and a[3] == 120.0  # clamped up to 0.85 x 130 = 110.50, then linear
    merged = with_real_rows(clean, gap_fill(clean))
    assert merged.filter(~F.col("es_simulado")).count() == clean.count()
