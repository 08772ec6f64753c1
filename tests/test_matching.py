"""Entity resolution against brute force, goldens and graph properties."""

import itertools
import random

import pytest

from pricelens.functions.similarity import lcs_length, normalize_title, token_set_ratio, token_sort_ratio
from pricelens.operators import matching
from pricelens.operators.components import connected_components, dense_rank_ids
from pricelens.operators.matching import entries_of, entry_specs, guard_pair_counts
from pricelens.operators.resolution import component_table, product_ids, resolve
from pricelens.plans.queries import clean_rows

from test_specs import MATCH_TITLES


def _clean(spark, rows):
    return spark.createDataFrame(
        [(i, t, p, 100.0 + i) for i, (t, p) in enumerate(rows)], "row_id long, nombre string, plataforma string, precio_actual_num double"
    )


def test_similarity_goldens():
    a = normalize_title('Portátil Lenovo IdeaPad Slim 3 15IRH10 15,3" Intel Core i5-13420H 16GB 512GB SSD')
    b = normalize_title('Lenovo IdeaPad Slim 3 15IRH10 15.3" i5-13420H/16GB/512GB SSD Windows 11')
    assert b == "lenovo ideapad slim 3 15irh10 15.3 i5-13420h 16gb 512gb ssd 11"
    assert round(token_set_ratio(a, b), 4) == 93.1034
    assert round(token_sort_ratio(a, b), 4) == 87.8788
    assert token_set_ratio("nutria air 8gb plata", "nutria 8gb") == 100.0
    assert round(token_sort_ratio("nutria air 8gb plata", "nutria 8gb"), 4) == 66.6667
    assert token_set_ratio("", "x") == 0.0 and token_sort_ratio("", "") == 100.0


def test_lcs_against_dynamic_programming():
    rng = random.Random(7)

    def dp(x, y):
        prev = [0] * (len(y) + 1)
        for ch in x:
            cur = [0]
            for j, cy in enumerate(y):
                cur.append(prev[j] + 1 if ch == cy else max(prev[j + 1], cur[j]))
            prev = cur
        return prev[-1]

    for _ in range(500):
        x = "".join(rng.choice("ab cñ") for _ in range(rng.randint(0, 40)))
        y = "".join(rng.choice("abc dñ") for _ in range(rng.randint(0, 40)))
        assert lcs_length(x, y) == dp(x, y)


def test_golden_clusters(spark):
    # Made-up titles: two products on two platforms each, and one alone.
    titles = [
        ("Marmota Book 14 16GB RAM 512GB SSD", "PcComponentes"), ("Marmota Book 14 16GB RAM 512GB SSD gris", "Amazon"),
        ("Nutria Air 13 8GB RAM 256GB SSD", "PcComponentes"), ("Nutria Air 13 8GB RAM 256GB SSD plata", "Amazon"),
        ("Castor Max 17 32GB RAM 1TB SSD", "Amazon"),
    ]
    clean = _clean(spark, titles)
    res = resolve(clean)
    ids = [r.producto_id for r in product_ids(clean, res).orderBy("row_id").collect()]
    assert ids == [0, 0, 1, 1, 2]


def test_same_platform_boundary_does_not_merge(spark):
    clean = _clean(spark, [(MATCH_TITLES[0][0], "Amazon"), (MATCH_TITLES[1][0], "Amazon")])
    ids = [r.producto_id for r in product_ids(clean, resolve(clean)).orderBy("row_id").collect()]
    assert ids == [0, 1]


def test_empty_input_gives_empty_ids(spark):
    clean = _clean(spark, [("x", "A")]).limit(0)
    out = product_ids(clean, resolve(clean))
    assert "producto_id" in out.columns and out.count() == 0


def _brute_force_edges(entries):
    want = {}
    for a, b in itertools.combinations(sorted(entries), 2):
        if any(x is not None and y is not None and x != y for x, y in zip(a[2:], b[2:])):
            continue
        na, nb = normalize_title(a[0]), normalize_title(b[0])
        if a[1] == b[1]:
            s = token_sort_ratio(na, nb)
            ok = s >= 88
        else:
            s = token_set_ratio(na, nb)
            ok = s >= 82
        if ok:
            want[(a[0], a[1], b[0], b[1])] = s
    return want


def test_edges_equal_brute_force_on_whole_small_table(spark, small_dir):
    clean = clean_rows(spark, small_dir)
    res = resolve(clean)
    got = {(r.nombre_a, r.plataforma_a, r.nombre_b, r.plataforma_b): r.score for r in res.edges().collect()}
    ents = [(r.nombre, r.plataforma, r.brand, r.ram_gb, r.storage_gb) for r in res.entry_units.collect()]
    want = _brute_force_edges(ents)
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_large_group_is_not_compared_within(spark, monkeypatch):
    # Made-up titles: 400 of one laptop, two of another, and one of a third.
    monkeypatch.setattr(matching, "AT_ONCE", 0)
    monkeypatch.setattr(matching, "FIRST_UNITS", 50)
    monkeypatch.setattr(matching, "SAMPLE_UNITS", 4)
    monkeypatch.setattr(matching, "MAIN_UNITS", 100)
    rows = [(f"Nutria Gris Lobo Pardo Norte {i}", "Fnac") for i in range(400)] + [("Castor Azul", "Fnac"), ("Castor Azul Zorro", "Amazon"), ("Tejo", "Amazon")]
    apart = resolve(_clean(spark, rows))
    assert sorted({(r.comp_nombre, r.n_entries) for r in component_table(apart).collect()}) == [("Castor Azul", 2), ("Nutria Gris Lobo Pardo Norte 0", 400), ("Tejo", 1)]
    assert apart.compared < 403 * 402 / 2 / 2


def test_components_are_those_of_all_edges(spark, small_dir, monkeypatch):
    for name, value in (("AT_ONCE", 0), ("FIRST_UNITS", 20), ("SAMPLE_UNITS", 2), ("MAIN_UNITS", 2)):
        monkeypatch.setattr(matching, name, value)
    res = resolve(clean_rows(spark, small_dir, "nombre"))
    entries = [(r.nombre, r.plataforma, r.root) for r in res.entry_components.collect()]
    place = {e[:2]: i for i, e in enumerate(entries)}
    edges = [(place[r.nombre_a, r.plataforma_a], place[r.nombre_b, r.plataforma_b]) for r in res.edges().collect()]
    label = _union_find(len(entries), edges)
    both = {(label[i], e[2]) for i, e in enumerate(entries)}
    assert len(both) == len({a for a, _ in both}) == len({b for _, b in both})


def test_guard_pair_counts_equal_brute_force(spark, small_dir):
    specs = entry_specs(entries_of(clean_rows(spark, small_dir)))
    got = {r.brand: (r.n_pairs, r.n_same_platform) for r in guard_pair_counts(specs).collect()}
    ents = [(r.nombre, r.plataforma, r.brand, r.ram_gb, r.storage_gb) for r in specs.collect()]
    want = {}
    for a, b in itertools.combinations(ents, 2):
        if any(x is not None and y is not None and x != y for x, y in zip(a[2:], b[2:])):
            continue
        brand = a[2] if a[2] is not None else b[2]
        n, s = want.get(brand, (0, 0))
        want[brand] = (n + 1, s + (a[1] == b[1]))
    assert got == want


def _union_find(n, edges):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {i: min(j for j in range(n) if find(j) == find(i)) for i in range(n)}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_equal_union_find(spark, seed):
    rng = random.Random(seed)
    n = 60
    edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(rng.randint(10, 70))]
    edges += [(i, i + 1) for i in range(40, 55)]  # a long chain
    nodes = spark.createDataFrame([(i,) for i in range(n)], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    got = {r.id: r.root for r in connected_components(nodes, e).collect()}
    assert got == _union_find(n, edges)


def test_dense_ids_are_dense_and_ordered(spark):
    df = spark.createDataFrame([(k * 7 + 3,) for k in range(500)], "v long").repartition(5)
    out = dense_rank_ids(df, "v", "id", partitions=4).orderBy("v").collect()
    assert [r.id for r in out] == list(range(500))


def test_component_table_names_least_entry(spark):
    rows = [("b title 16GB", "X"), ("b title 16GB", "Y"), ("zz other", "X")]
    clean = _clean(spark, rows)
    comp = {(r.nombre, r.plataforma): (r.comp_nombre, r.comp_plataforma, r.n_entries) for r in component_table(resolve(clean)).collect()}
    assert comp[("b title 16GB", "Y")] == ("b title 16GB", "X", 2)
    assert comp[("zz other", "X")] == ("zz other", "X", 1)


def test_lines_are_read_once_to_number_products(spark, small_dir):
    clean = clean_rows(spark, small_dir, "nombre")
    plan = product_ids(clean, resolve(clean))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
