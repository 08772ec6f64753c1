"""Price alerts: the same whatever the batches, the restarts and the parts a title is worked on in."""

from pricelens.operators.clean import parse_listings
from pricelens.sources.tables import read_listing_raw
from pricelens.streaming.alerts import LOWS, cheaper_than_before


def test_parts_of_a_title_change_nothing(spark, small_dir):
    kept = parse_listings(read_listing_raw(spark, small_dir)).dropna(subset=["nombre", "precio_actual_num", "fecha_extraccion"])
    none = spark.createDataFrame([], LOWS)
    whole = sorted(cheaper_than_before(kept, none).collect())
    assert whole and whole == sorted(cheaper_than_before(kept, none, part_lines=50).collect())
