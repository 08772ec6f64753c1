"""Jobs that write: what lies in their folders, and what they report."""

import os

import pytest
from pricelens.operators.clean import SchemaError
from pricelens.sources.external import ingest_external
from pricelens.sources.tables import RAW_COLUMNS


@pytest.fixture(scope="module")
def raw(spark):
    # Made-up lines.
    lines = [
        (1, "Portátil HP 8GB RAM 256GB SSD", "100 €", "2026-03-01 09:00"), (2, "Portátil HP 8GB RAM 256GB SSD", "90 €", "2026-03-01 09:00"),
        (3, "Portátil HP 8GB RAM 256GB SSD", "120 €", "2026-03-04 09:00"), (4, "Monitor HP", "50 €", "2026-03-04 09:00"), (5, "Portátil X", "?", "2026-03-04 09:00"),
    ]
    return spark.createDataFrame([(i, f"precios_portatiles_{f[:10].replace('-', '')}_0900.csv", n, p, "Fnac", f) for i, n, p, f in lines], "row_id long, file_name string, nombre string, precio_actual string, plataforma string, fecha string")


def days(path):
    return sorted(d for d in os.listdir(path) if d.startswith("snapshot_date="))


def test_external_lists_become_raw_lines(spark):
    market = spark.createDataFrame([(" Portátil A ", 616.81), (None, None)], "name string, price double")
    found = ingest_external(market, "Amazon")
    assert found.columns == list(RAW_COLUMNS)
    assert [(r.nombre, r.precio_actual, r.plataforma, r.enlace) for r in found.collect()] == [("Portátil A", "616.81", "Amazon", None), (None, None, "Amazon", None)]
    with pytest.raises(SchemaError):
        ingest_external(market, "Amazon", name_col="title")
