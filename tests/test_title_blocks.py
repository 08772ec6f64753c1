"""Titles scored block by block have the scores of single pairs."""

import random

import numpy as np

from pricelens.functions.similarity import pair_scores
from pricelens.functions.title_blocks import LONG_TITLE, Block, BlockPair
from pricelens.operators.matching import candidate_unit_pairs, entry_specs, units_of

WORDS = ["hp", "15", "i5", "8gb", "512gb", "ssd", "hp15", "fhd", "ryzen", "5", "a", "aa", "ñ", "corvid", "corvid2", "14ah4", "14ah5"]


def block(rng, first, size):
    titles = [" ".join(sorted(rng.choices(WORDS, k=rng.randint(0, 9)))) for _ in range(size)]
    titles[0] = " ".join(sorted(WORDS * (LONG_TITLE // 40)))
    return Block(np.arange(first, first + size), titles, [rng.sample(["Amazon", "Fnac", "MediaMarkt"], rng.randint(1, 2)) for _ in titles])


def groups(pairs):
    label = {}
    for a, b in pairs:
        both = label.get(a, {a}) | label.get(b, {b})
        label.update(dict.fromkeys(both, both))
    return {frozenset(g) for g in label.values()}


def test_blocks_score_as_single_pairs():
    rng = random.Random(5)
    a, b = block(rng, 0, 150), block(rng, 150, 140)
    for x, y, own in ((a, b, False), (a, a, True)):
        pair = BlockPair(x, y, own, 88.0, 82.0)
        found = {(int(i), int(j)): scores for part in pair.matches() for i, j, *scores in zip(*part)}
        expected = {}
        for i, s, p in zip(x.units, x.titles, x.platforms):
            for j, t, q in zip(y.units, y.titles, y.platforms):
                if (not own or i < j) and (scores := pair_scores(s, t, p, q, 88.0, 82.0)) != (None, None):
                    expected[int(i), int(j)] = [np.nan if v is None else v for v in scores]
        assert len(expected) > 100 and set(found) == set(expected)
        assert all(np.allclose(found[k], expected[k], atol=1e-9, equal_nan=True) for k in expected)
        assert groups(zip(*(c.tolist() for c in pair.links()))) == groups(expected)


def test_titles_are_paired_in_blocks(spark):
    # Made-up titles of one brand, all compatible: their 44,850 pairs must not become rows.
    rows = [(f"hp modelo{i} 16gb ram 512gb ssd", "Fnac") for i in range(300)]
    _, units = units_of(entry_specs(spark.createDataFrame(rows, "nombre string, plataforma string")))
    assert candidate_unit_pairs(units).count() == 1
