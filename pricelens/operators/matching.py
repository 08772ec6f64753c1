"""Entity resolution: guarded fuzzy title matching between listing entries.

An *entry* is a distinct (nombre, plataforma) of the clean rows. Two entries
are compatible unless brand, RAM or storage (matching rules, read from the
raw title) are both known and differ. A compatible pair is an edge when its
similarity reaches the threshold of its kind: ``token_sort`` on the same
platform, ``token_set`` across platforms, both on normalised titles.

Plan, built for large catalogues:

1. Entries collapse into *units*: equal normalised title and equal specs.
   Scores depend only on the normalised titles, the guard only on specs, so
   pairs are scored once per unit pair, not per entry pair.
2. Candidate unit pairs are generated exactly from the guard: units of one
   spec signature (brand, RAM, storage with nulls as wildcards) are packed
   into blocks of bounded size, and blocks of compatible signatures are
   paired. Only blocks are shuffled, never single pairs.
3. All pairs of two blocks are scored together as arrays: letter counts and
   common tokens settle most, the exact LCS runs where a score is still open.
4. To group products, pairs that are connected already need no comparison.
   So units are first compared within their block, then some of each signature
   with all compatible ones. In large catalogues that joins most units to one
   group, and only those outside it are left to compare with all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from pricelens.functions.similarity import normalize_name, sorted_tokens, token_set
from pricelens.functions.specs import match_brand, match_ram, match_storage
from pricelens.functions.title_blocks import block_links, block_matches
from pricelens.operators.components import connected_components
from pricelens.session import ship_package

SORT_THRESHOLD = 88.0
SET_THRESHOLD = 82.0
# Units that are packed into one row; two such rows are compared at once.
BLOCK_UNITS = 2048
# Pairs of units, compatible or not, up to which all are compared at once: several steps take longer to start.
AT_ONCE = 400_000_000
# Units of a block that are compared first, when nothing is connected yet.
FIRST_UNITS = 1024
# Units of each signature that are compared with all compatible ones next, about.
SAMPLE_UNITS = 16
# A group of fewer units is not worth setting apart.
MAIN_UNITS = 1000
TASKS_PER_CORE = 3


def entries_of(clean: DataFrame) -> DataFrame:
    """Distinct (nombre, plataforma) entries of clean rows."""
    return clean.select("nombre", "plataforma").distinct()


def entry_specs(entries: DataFrame) -> DataFrame:
    """Entries with their normalised title and guard specs (computed once per distinct title)."""
    titles = entries.select("nombre").distinct()
    feats = titles.select(
        "nombre",
        normalize_name("nombre").alias("norm"),
        match_brand("nombre").alias("brand"),
        match_ram("nombre").alias("ram_gb"),
        match_storage("nombre").alias("storage_gb"),
    )
    return entries.join(feats, "nombre")


def _sig_key() -> F.Column:
    return F.concat_ws(
        "|",
        F.coalesce(F.col("brand"), F.lit("~")),
        F.coalesce(F.col("ram_gb").cast("string"), F.lit("~")),
        F.coalesce(F.col("storage_gb").cast("string"), F.lit("~")),
    )


UNIT_KEY = ("norm", "brand", "ram_gb", "storage_gb", "_plat_key")


def units_of(specs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group entries into units; returns (entry -> unit, unit table).

    A unit is (norm, brand, ram, storage); an empty normalised title also
    keeps its platform, because empty titles only match on one platform.
    Unit ids are assigned once and pinned by a reliable checkpoint.
    """
    keyed = specs.withColumn("_plat_key", F.when(F.col("norm") == "", F.col("plataforma")).otherwise(F.lit("")))
    units = keyed.groupBy(*UNIT_KEY).agg(
        F.array_sort(F.collect_set("plataforma")).alias("plats"),
        F.count(F.lit(1)).alias("n_entries"),
    ).withColumn("unit", F.monotonically_increasing_id())
    units = units.withColumn("sig", _sig_key())
    units = units.withColumn("ts", sorted_tokens(F.col("norm"))).withColumn("tset", token_set(F.col("norm")))
    units = units.checkpoint()
    k = units.select(*[F.col(c).alias("_u_" + c) for c in UNIT_KEY], "unit")
    cond = None
    for c in UNIT_KEY:
        part = keyed[c].eqNullSafe(k["_u_" + c])
        cond = part if cond is None else cond & part
    entry_units = keyed.join(k, cond).select("nombre", "plataforma", "norm", "brand", "ram_gb", "storage_gb", "unit")
    return entry_units, units.drop("_plat_key")


def _compatible(a: str, b: str) -> F.Column:
    cond = F.lit(True)
    for c in ("brand", "ram_gb", "storage_gb"):
        x, y = F.col(f"{a}.{c}"), F.col(f"{b}.{c}")
        cond = cond & (x.isNull() | y.isNull() | (x == y))
    return cond


def unit_blocks(units: DataFrame, size: int = BLOCK_UNITS) -> DataFrame:
    """Units packed into rows of about ``size`` at most; those of a ``block`` have equal specs.

    Units with ``rare`` tokens are only compared where one holds such a token of the other.
    Those with a ``root`` are linked by it, and not compared if they share it.
    """
    compared = [c for c in ("unit", "ts", "plats", "rare", "root") if c in units.columns]
    cell = F.pmod(F.xxhash64("unit"), F.ceil(F.col("n") / size))
    placed = units.join(_sizes(units), "sig").withColumn("block", F.struct("sig", cell.alias("cell")))
    return placed.groupBy("block").agg(
        F.first("brand").alias("brand"), F.first("ram_gb").alias("ram_gb"), F.first("storage_gb").alias("storage_gb"),
        F.collect_list(F.struct(*compared)).alias("members"),
    )


def _sizes(units: DataFrame) -> DataFrame:
    return units.groupBy("sig").agg(F.count(F.lit(1)).alias("n"))


def _pairs_of(a: DataFrame, b: DataFrame, condition: F.Column, own: F.Column) -> DataFrame:
    """Blocks of ``b``, each with the ``members`` of compatible blocks of ``a``: several small ones share a row."""
    # A nested-loop join, but of one short row for each block.
    specs = ("block", "brand", "ram_gb", "storage_gb")
    met = a.select(*specs, F.size("members").alias("n")).alias("a").join(b.select(*specs).alias("b"), _compatible("a", "b") & condition)
    met = met.select(F.col("a.block").alias("block_a"), F.col("b.block").alias("block_b"), "n", own.alias("own"))
    before = F.sum("n").over(Window.partitionBy("block_b", "own").orderBy("block_a")) - F.col("n")
    met = met.select("block_a", "block_b", "own", F.floor(before / BLOCK_UNITS).alias("part"))
    met = met.join(a.select(F.col("block").alias("block_a"), "members"), "block_a")
    met = met.groupBy("block_b", "own", "part").agg(F.flatten(F.collect_list("members")).alias("members_a"))
    return met.join(b.select(F.col("block").alias("block_b"), F.col("members").alias("members_b")), "block_b")


def candidate_unit_pairs(units: DataFrame) -> DataFrame:
    """Every compatible unordered pair of units, as pairs of blocks; a block is also paired with itself."""
    blocks = unit_blocks(units)
    return _pairs_of(blocks, blocks, F.col("a.block") <= F.col("b.block"), F.col("a.block") == F.col("b.block"))


def pairs_with_known(new: DataFrame, known: DataFrame) -> DataFrame:
    """Every compatible pair of a new and a known unit, as pairs of blocks."""
    return _pairs_of(unit_blocks(new), unit_blocks(known), F.lit(True), F.lit(False))


def _pairs_within(units: DataFrame) -> DataFrame:
    """Blocks of ``FIRST_UNITS``, each paired with itself alone."""
    blocks = unit_blocks(units, FIRST_UNITS)
    return blocks.select(F.col("block").alias("block_b"), F.lit(True).alias("own"), F.lit(0).alias("part"), F.col("members").alias("members_a"), F.col("members").alias("members_b"))


def _spread(pairs: DataFrame) -> GroupedData:
    spark = pairs.sparkSession
    ship_package(spark)
    # Blocks are small to store but long to compare, so their number decides on the tasks, not their size.
    tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    keys = ("block_b", "own", "part")
    return pairs.repartition(tasks, *keys).groupBy(*keys)


def score_unit_pairs(pairs: DataFrame, sort_threshold: float = SORT_THRESHOLD, set_threshold: float = SET_THRESHOLD) -> DataFrame:
    """Links (``unit_a``, ``unit_b``) that connect the same units as all accepted pairs of units do.

    Accepted are pairs that share a platform and reach ``sort_threshold``, or
    are on different ones and reach ``set_threshold``. They can grow with the
    square of the titles, the links cannot. Units with a ``root`` are named by
    it. Rows without units hold the number of pairs ``compared``.
    """
    return _spread(pairs).applyInArrow(block_links(sort_threshold, set_threshold), "unit_a long, unit_b long, compared long")


def joined_roots(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``unit`` and ``root`` after ``links`` (``unit_a``, ``unit_b``) between roots; the smallest names a group."""
    links = links.filter("unit_a is not null").select(F.col("unit_a").alias("src"), F.col("unit_b").alias("dst"))
    found = connected_components(links.select(F.col("src").alias("id")).union(links.select("dst")), links)
    moved = found.filter("id != root").select(F.col("id").alias("root"), F.col("root").alias("to"))
    return roots.join(moved, "root", "left").select("unit", F.coalesce("to", "root").alias("root"))


def first_roots(new: DataFrame, known: DataFrame, sort_threshold: float = SORT_THRESHOLD, set_threshold: float = SET_THRESHOLD) -> tuple[DataFrame, int]:
    """``unit`` and ``root`` of all units after a first, short comparison, and how many pairs it took.

    ``known`` units have a ``root`` already. Whatever is joined here belongs
    together, but more can: ``open_pairs`` are left to compare. If there are
    few pairs, that is all of them.
    """
    n_new = new.count()
    if n_new * (n_new + known.count()) <= AT_ONCE:
        return new.select("unit", F.col("unit").alias("root")).union(known.select("unit", "root")), 0
    within = score_unit_pairs(_pairs_within(new), sort_threshold, set_threshold).checkpoint()
    # A unit is in one block, which links it to the smallest of its group.
    linked = within.filter("unit_a is not null").select(F.col("unit_a").alias("unit"), F.col("unit_b").alias("root"))
    own = new.select("unit").join(linked, "unit", "left").select("unit", F.coalesce("root", "unit").alias("root")).checkpoint()
    rooted = new.join(own, "unit")
    sampled = F.pmod(F.xxhash64("unit", F.lit(1)), F.ceil(F.col("n") / SAMPLE_UNITS)) == 0
    sample = rooted.join(_sizes(new), "sig").filter(sampled).drop("n")
    across = score_unit_pairs(pairs_with_known(sample, rooted.unionByName(known)), sort_threshold, set_threshold).checkpoint()
    compared = within.union(across).agg(F.coalesce(F.sum("compared"), F.lit(0))).first()[0]
    return joined_roots(own.union(known.select("unit", "root")), across).checkpoint(), compared


def open_pairs(new: DataFrame, known: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs of blocks with every compatible pair of units of which one is ``new``, except pairs within the largest group."""
    largest = roots.groupBy("root").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= MAIN_UNITS).orderBy(F.desc("n"), "root").first()
    main = F.col("root") == largest["root"] if largest else F.lit(False)
    new, known = (units.drop("root").join(roots, "unit") for units in (new, known))
    rest = new.filter(~main)
    pairs = candidate_unit_pairs(rest).unionByName(pairs_with_known(rest, new.filter(main).unionByName(known)))
    return pairs.unionByName(pairs_with_known(known.filter(~main), new.filter(main))) if largest else pairs


def unit_edges(pairs: DataFrame, sort_threshold: float = SORT_THRESHOLD, set_threshold: float = SET_THRESHOLD) -> DataFrame:
    """All accepted pairs of units with ``sort_score`` and ``set_score`` where they pass (null where that kind does not)."""
    schema = "unit_a long, unit_b long, sort_score double, set_score double"
    return _spread(pairs).applyInArrow(block_matches(sort_threshold, set_threshold), schema)


def match_edges(entry_units: DataFrame, scored: DataFrame) -> DataFrame:
    """Entry-level edges: one row per accepted unordered pair, a < b by (nombre, plataforma).

    Pairs inside one unit always match (same title after normalisation) except
    across platforms when the normalised title is empty. Pairs across units
    take the score of their kind.
    """
    e = entry_units.select("nombre", "plataforma", "norm", "unit")
    a = e.select([F.col(c).alias(c + "_x") for c in e.columns])
    b = e.select([F.col(c).alias(c + "_y") for c in e.columns])
    # Within a unit: pairs of its entries.
    inside = a.join(b, (F.col("unit_x") == F.col("unit_y"))).filter(
        F.struct("nombre_x", "plataforma_x") < F.struct("nombre_y", "plataforma_y")
    )
    inside = inside.filter((F.col("plataforma_x") == F.col("plataforma_y")) | (F.col("norm_x") != "")).select(
        "nombre_x", "plataforma_x", "nombre_y", "plataforma_y", F.lit(100.0).alias("score")
    )
    # Across units: expand accepted unit pairs to their entries.
    s = scored.select("unit_a", "unit_b", "sort_score", "set_score")
    across = (
        s.join(a, s["unit_a"] == a["unit_x"]).join(b, s["unit_b"] == b["unit_y"])
        .withColumn("score", F.when(F.col("plataforma_x") == F.col("plataforma_y"), F.col("sort_score")).otherwise(F.col("set_score")))
        .filter(F.col("score").isNotNull())
        .select("nombre_x", "plataforma_x", "nombre_y", "plataforma_y", "score")
    )
    both = inside.unionByName(across)
    first = F.struct("nombre_x", "plataforma_x") < F.struct("nombre_y", "plataforma_y")
    return both.select(
        F.when(first, F.col("nombre_x")).otherwise(F.col("nombre_y")).alias("nombre_a"),
        F.when(first, F.col("plataforma_x")).otherwise(F.col("plataforma_y")).alias("plataforma_a"),
        F.when(first, F.col("nombre_y")).otherwise(F.col("nombre_x")).alias("nombre_b"),
        F.when(first, F.col("plataforma_y")).otherwise(F.col("plataforma_x")).alias("plataforma_b"),
        (F.col("plataforma_x") == F.col("plataforma_y")).alias("same_platform"),
        "score",
    )


def guard_pair_counts(specs: DataFrame) -> DataFrame:
    """Compatible entry pairs per pair brand, counted from signature aggregates (no pair listing).

    For signatures s, t the pairs are n(s)·n(t) (s != t) or n(s)(n(s)-1)/2
    (s = t); same-platform pairs sum the per-platform products.
    """
    per = specs.groupBy("brand", "ram_gb", "storage_gb", "plataforma").agg(F.count(F.lit(1)).alias("c"))
    per = per.withColumn("sig", _sig_key())
    sig_tot = per.groupBy("sig").agg(
        F.first("brand").alias("brand"), F.first("ram_gb").alias("ram_gb"), F.first("storage_gb").alias("storage_gb"),
        F.sum("c").alias("n"),
    )
    sp = sig_tot.alias("a").join(sig_tot.alias("b"), _compatible("a", "b") & (F.col("a.sig") <= F.col("b.sig"))).select(
        F.col("a.sig").alias("sa"), F.col("b.sig").alias("sb"),
        F.coalesce(F.col("a.brand"), F.col("b.brand")).alias("pair_brand"),
        F.col("a.n").alias("na"), F.col("b.n").alias("nb"),
    )
    pa = per.select(F.col("sig").alias("sa"), F.col("plataforma").alias("p"), F.col("c").alias("ca"))
    pb = per.select(F.col("sig").alias("sb"), F.col("plataforma").alias("p"), F.col("c").alias("cb"))
    same = sp.join(pa, "sa").join(pb, ["sb", "p"]).groupBy("sa", "sb").agg(
        F.sum(F.when(F.col("sa") == F.col("sb"), F.shiftright(F.col("ca") * (F.col("ca") - 1), 1)).otherwise(F.col("ca") * F.col("cb"))).alias("same")
    )
    out = sp.join(same, ["sa", "sb"], "left").withColumn(
        "pairs", F.when(F.col("sa") == F.col("sb"), F.shiftright(F.col("na") * (F.col("na") - 1), 1)).otherwise(F.col("na") * F.col("nb"))
    )
    return out.groupBy(F.col("pair_brand").alias("brand")).agg(
        F.sum("pairs").cast("long").alias("n_pairs"), F.coalesce(F.sum("same"), F.lit(0)).cast("long").alias("n_same_platform")
    ).filter(F.col("n_pairs") > 0)
