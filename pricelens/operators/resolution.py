"""Product resolution: clean rows -> entries -> units -> edges -> components -> product ids."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators.blocking import with_rare_tokens
from pricelens.operators.components import dense_rank_ids
from pricelens.operators.matching import (
    SET_THRESHOLD,
    SORT_THRESHOLD,
    candidate_unit_pairs,
    entry_specs,
    first_roots,
    joined_roots,
    match_edges,
    open_pairs,
    score_unit_pairs,
    unit_edges,
    units_of,
)
from pricelens.operators.skew import salted_lookup_join
from pricelens.session import checkpoint_dir

log = logging.getLogger("pricelens")


@dataclass
class Resolution:
    """Entries and the units they read alike in. Units are compared once pairs or components are asked for."""

    entries: DataFrame  # nombre, plataforma, first_row (its smallest row_id), n_rows
    entry_units: DataFrame  # nombre, plataforma, norm, brand, ram_gb, storage_gb, unit
    units: DataFrame
    sort_threshold: float
    set_threshold: float

    def edges(self) -> DataFrame:
        """Entry-level accepted pairs."""
        return match_edges(self.entry_units, unit_edges(candidate_unit_pairs(self.units), self.sort_threshold, self.set_threshold))

    @cached_property
    def _grouped(self) -> tuple[DataFrame, int]:
        """``unit`` and ``root`` of all units, and how many pairs were compared for it."""
        thresholds = (self.sort_threshold, self.set_threshold)
        none = self.units.withColumn("root", F.col("unit")).filter(F.lit(False))
        roots, compared = first_roots(self.units, none, *thresholds)
        links = score_unit_pairs(open_pairs(self.units, none, roots), *thresholds).checkpoint()
        return joined_roots(roots, links), compared + links.agg(F.coalesce(F.sum("compared"), F.lit(0))).first()[0]

    @property
    def compared(self) -> int:
        """Pairs of units that were compared to find the components."""
        return self._grouped[1]

    @cached_property
    def entry_components(self) -> DataFrame:
        """``nombre``, ``plataforma``, ``root`` of every entry."""
        return self.entry_units.join(self._grouped[0], "unit").select("nombre", "plataforma", "root").checkpoint()


def resolve(
    clean: DataFrame, sort_threshold: float = SORT_THRESHOLD, set_threshold: float = SET_THRESHOLD, rare_tokens: int | None = None
) -> Resolution:
    """Match all entries of the clean rows (noise included, as given) and close transitively.

    With ``rare_tokens``, for large catalogues, titles are only compared with
    those that hold one of their so many least frequent tokens. That can miss
    pairs, but joins none that exact matching would not.
    """
    checkpoint_dir(clean.sparkSession)
    # Written down once, as parsing all lines takes longer than most of what follows.
    entries = clean.groupBy("nombre", "plataforma").agg(F.min("row_id").alias("first_row"), F.count(F.lit(1)).alias("n_rows")).checkpoint()
    entry_units, units = units_of(entry_specs(entries.select("nombre", "plataforma")))
    if rare_tokens is not None:
        units = with_rare_tokens(units, rare_tokens).checkpoint()
    found = Resolution(entries, entry_units.checkpoint(), units, sort_threshold, set_threshold)
    if rare_tokens is not None:
        log.info("matching: %d pairs of titles compared", found.compared)
    return found


def component_table(res: Resolution) -> DataFrame:
    """Per entry: its component named by the least (nombre, plataforma) entry, and the component size."""
    info = res.entry_components.groupBy("root").agg(
        F.min(F.struct("nombre", "plataforma")).alias("_first"), F.count(F.lit(1)).alias("n_entries")
    )
    return res.entry_components.join(info, "root").select(
        "nombre", "plataforma",
        F.col("_first.nombre").alias("comp_nombre"), F.col("_first.plataforma").alias("comp_plataforma"),
        "n_entries", F.col("root").alias("grupo_id"),
    )


def product_ids(clean: DataFrame, res: Resolution) -> DataFrame:
    """Clean rows with ``producto_id``: components numbered 0.. by their smallest row_id."""
    keys = ["nombre", "plataforma"]
    rooted = res.entries.join(res.entry_components, keys)
    firsts = rooted.groupBy("root").agg(F.min("first_row").alias("_first_row"))
    numbered = dense_rank_ids(firsts, "_first_row", "producto_id").select("root", "producto_id")
    ids = rooted.join(numbered, "root").select(*keys, "producto_id").checkpoint()
    # Rows are only read for this join: how many an entry has is known.
    return salted_lookup_join(clean, ids, keys, counts=res.entries.select(*keys, F.col("n_rows").alias("n")))
