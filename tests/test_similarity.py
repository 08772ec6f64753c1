"""Pair scoring bounds agree with the plain similarity definitions."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from pricelens.functions.similarity import char_overlap, lcs_length, pair_scores, token_set_ratio, token_sort_ratio

TOKENS = st.lists(st.sampled_from(["hp", "15", "i5", "8gb", "512gb", "ssd", "hp15", "fhd", "ryzen", "5", "a", "aa", "ñ"]), max_size=8)
PLATS = st.lists(st.sampled_from(["Amazon", "PcComponentes", "MediaMarkt"]), min_size=1, max_size=3, unique=True)


def _sorted_tokens(tokens):
    return " ".join(sorted(tokens))


@settings(max_examples=400, deadline=None)
@given(TOKENS, TOKENS, PLATS, PLATS)
def test_pair_scores_match_definitions(ta, tb, pa, pb):
    a, b = _sorted_tokens(ta), _sorted_tokens(tb)
    sort_score, set_score = pair_scores(a, b, pa, pb, 88.0, 82.0)
    expect_sort = token_sort_ratio(a, b) if set(pa) & set(pb) else None
    if expect_sort is not None and expect_sort < 88.0 - 1e-9:
        expect_sort = None
    cross = not (len(pa) == 1 and len(pb) == 1 and pa[0] == pb[0])
    expect_set = token_set_ratio(a, b) if cross else None
    if expect_set is not None and expect_set < 82.0 - 1e-9:
        expect_set = None
    assert (sort_score is None) == (expect_sort is None)
    assert (set_score is None) == (expect_set is None)
    if sort_score is not None:
        assert abs(sort_score - expect_sort) < 1e-9
    if set_score is not None:
        assert abs(set_score - expect_set) < 1e-9


def test_char_overlap_bounds_lcs():
    rng = random.Random(7)
    for _ in range(2000):
        a = "".join(rng.choice("ab 1ñ") for _ in range(rng.randint(0, 12)))
        b = "".join(rng.choice("ab 1ñ") for _ in range(rng.randint(0, 12)))
        assert lcs_length(a, b) <= char_overlap(a, b) <= min(len(a), len(b))
