"""Product groups: review tables, rare tokens, and a catalogue that grows."""

import datetime as dt
import os

from pricelens.operators.blocking import blocking_recall
from pricelens.operators.resolution import component_table, resolve
from pricelens.plans.queries import clean_rows


def test_blocking_recall_by_hand(spark):
    # Made-up titles. Frequencies: x 4, y 2, z 2, others 1.
    entries = [("1", "P", "x y a"), ("2", "P", "x y"), ("3", "Q", "x z b"), ("4", "Q", "x z"), ("5", "Q", "")]
    edges = [("1", "P", "2", "P", True), ("1", "P", "3", "Q", False), ("4", "Q", "5", "Q", True)]
    found = blocking_recall(
        spark.createDataFrame(entries, "nombre string, plataforma string, norm string"),
        spark.createDataFrame(edges, "nombre_a string, plataforma_a string, nombre_b string, plataforma_b string, same_platform boolean"), 3,
    )
    # Rare tokens: a y x; y x; b z x; z x.
    assert {(r.k, r.same_platform): (r.n_edges, r.n_found, r.recall, r.n_lookups) for r in found.collect()} == {
        (1, True): (2, 1, 0.5, 2), (1, False): (1, 0, 0.0, 0), (2, True): (2, 1, 0.5, 6), (2, False): (1, 0, 0.0, 4),
        (3, True): (2, 1, 0.5, 8), (3, False): (1, 1, 1.0, 8),
    }


def grouped(rows, group):
    groups = {}
    for r in rows:
        groups.setdefault(r[group], set()).add((r.nombre, r.plataforma))
    return sorted(map(sorted, groups.values()))


def test_rare_tokens_lose_few_pairs_and_join_none(spark, small_dir):
    clean = clean_rows(spark, small_dir, "nombre")
    exact, quick = resolve(clean), resolve(clean, rare_tokens=4)
    whole = {e: i for i, g in enumerate(grouped(component_table(exact).collect(), "grupo_id")) for e in g}
    parts = grouped(component_table(quick).collect(), "grupo_id")
    assert all(len({whole[e] for e in g}) == 1 for g in parts)
    part = {e: i for i, g in enumerate(parts) for e in g}
    edges = exact.edges().collect()
    lost = sum(part[r.nombre_a, r.plataforma_a] != part[r.nombre_b, r.plataforma_b] for r in edges)
    assert lost <= max(5, 0.05 * len(edges))
    assert quick.compared > 0
