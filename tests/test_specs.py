"""Spec rules on sample shop titles and on the documented examples of each rule."""

import pytest
from pricelens.operators.clean import clean_listings

# Made-up titles and prices: title, price, crossed-out price, discount.
SAMPLE = [
    ("Impresora láser Norte P100", "80 €", "100 €", 20.0),
    ('Portátil Acer Aurora 5, Intel Core i5-1240P, 8GB, 512GB SSD, 15,6", Windows 11', "600 €", "800,00 €", 25.0),
    ('Monitor curvo Sur 32"', "210 €", None, None),
    ('Portátil Lenovo Brisa, AMD Ryzen 7 7730U, 16GB RAM, 1TB SSD, GeForce RTX 4050, 14"', "Precio de venta 1.080 €", "Precio original 1.200 €", 10.0),
    ("Tablet Este 10", "99,90 €", "120 €", 16.75),
    ('Apple MacBook Pro M3 Pro 16GB 512GB SSD 14"', "2.000 €", None, None),
]

EXPECTED_SPECS = {
    1: ("Acer", 8, 512, "Core i5 1240P", None, 15.6, "Windows 11"),
    3: ("Lenovo", 16, 1024, "Ryzen 7 7730U", "GeForce RTX 4050", 14.0, None),
    5: ("Apple", 16, 512, "Apple M3 Pro", None, 14.0, "macOS"),
}


@pytest.fixture(scope="module")
def sample_raw(spark):
    rows = [(i + 1, "f.csv", n, a, o, "ElCorteIngles", "2026-04-20 22:47") for i, (n, a, o, _) in enumerate(SAMPLE)]
    return spark.createDataFrame(rows, "row_id long, file_name string, nombre string, precio_actual string, precio_original string, plataforma string, fecha string")


def test_sample_discounts_and_noise(sample_raw):
    clean = clean_listings(sample_raw).orderBy("row_id").collect()
    assert [r.row_id - 1 for r in clean] == sorted(EXPECTED_SPECS)
    for r in clean:
        assert r.descuento_pct == SAMPLE[r.row_id - 1][3]


def _apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(fn("t")).collect()]


# Made-up titles.
MATCH_TITLES = [
    ('Portátil HP Llano 15,6" 8GB DDR4 256GB SSD', "hp", 8, 256),
    ("ASUS Cumbre i7/32GB/1TB SSD", "asus", 32, 1024),
    ("Portátil Huawei Costa 16GB RAM", "huawei", 16, None),
]
