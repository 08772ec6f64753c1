"""Token similarities between all titles of two blocks at once, as arrays.

The scores are those of ``pair_scores``. For whole blocks, the letters that
two titles share and the tokens that they have in common are counted for all
pairs together. These counts settle most pairs; the others, a few in a
hundred, take the bit-parallel LCS, again many pairs at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pricelens.functions.similarity import pair_scores

# Rows of a block that are compared at a time, so that their counts stay in the processor's cache.
STRIP = 128
# Longer titles are rare, and scored one by one: arrays would be padded to their length.
LONG_TITLE = 512
# Cells of the table of letter positions that one round of the LCS may fill.
LCS_CELLS = 1 << 17

_EPS = 1e-9
_ROUNDING = 1e-2  # of percentages in single precision


@dataclass
class Block:
    """Titles (sorted tokens) with their unit ids and the platforms that carry them.

    With ``rare``, some tokens of each title, only titles of which one holds a
    rare token of the other are compared. With ``roots``, units that share one
    are connected already, and links are between roots.
    """

    units: np.ndarray
    titles: Sequence[str]
    platforms: Sequence[Sequence[str]]
    rare: Sequence[Sequence[str]] | None = None
    roots: np.ndarray | None = None


def _incidence(keys: list[list[str]], index: dict[str, int]) -> np.ndarray:
    """One row for each list, 1 where it holds a key of ``index``; the last column stays 0."""
    held = np.zeros((len(keys), len(index) + 1), np.float32)
    cells = [(i, index[k]) for i, row in enumerate(keys) for k in row if k in index]
    if cells:
        held[tuple(np.array(cells).T)] = 1
    return held


def _shared(a: list[list[str]], b: list[list[str]]) -> dict[str, int]:
    both = {k for row in a for k in row} & {k for row in b for k in row}
    return {k: i for i, k in enumerate(sorted(both))}


class _Side:
    """What is counted once for each title of a block."""

    def __init__(self, block: Block, tokens: list[list[str]], words: dict[str, int], shops: dict[str, int], letters: np.ndarray):
        self.tokens, self.titles, self.platforms = tokens, block.titles, block.platforms
        self.held = _incidence(tokens, words)
        self.rare = None if block.rare is None else _incidence(block.rare, words)
        self.shops = _incidence(block.platforms, shops)
        self.one_shop = np.array([len(p) == 1 for p in block.platforms], bool)
        self.length = np.array([len(t) for t in block.titles], np.int32)
        # Each token counts with the space after it.
        sets = ["".join(f"{t} " for t in row) for row in tokens]
        self.size = np.array([len(s) for s in sets], np.int32)
        self.long = np.maximum(self.length, self.size) > LONG_TITLE
        self.sort_counts, self.sort_codes = self._letters(block.titles, letters)
        self.set_counts, self.set_codes = self._letters(sets, letters)
        self.word_at = np.full(self.set_codes.shape, len(words), np.int32)
        for i, row in enumerate(tokens):
            if not self.long[i]:
                at = np.repeat([words.get(t, len(words)) for t in row], [len(t) + 1 for t in row])
                self.word_at[i, : len(at)] = at

    def _letters(self, texts: Sequence[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each letter is in each text, and the texts as letter numbers from 1, padded with 0 (long ones left out)."""
        sizes = np.array([len(t) for t in texts], np.int64)
        numbers = np.searchsorted(letters, _code_points("".join(texts))) + 1
        row = np.repeat(np.arange(len(texts)), sizes)
        width = len(letters) + 1
        counts = np.bincount(row * width + numbers, minlength=len(texts) * width).reshape(len(texts), width)[:, 1:]
        codes = np.zeros((len(texts), int(sizes[~self.long].max(initial=0))), np.int32)
        kept = np.where(self.long, 0, sizes)
        codes[np.arange(codes.shape[1]) < kept[:, None]] = numbers[~self.long[row]]
        return np.ascontiguousarray(counts.T.astype(np.uint16 if sizes.max(initial=0) < 1 << 16 else np.int64)), codes


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _overlap(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Letters that two texts share, for all pairs: no common subsequence is longer."""
    total = np.zeros((a.shape[1], b.shape[1]), a.dtype if a.dtype.itemsize > b.dtype.itemsize else b.dtype)
    least = np.empty_like(total)
    for x, y in zip(a, b):
        if x.any():
            total += np.minimum(x[:, None], y[None, :], out=least)
    return total


def lcs_lengths(x: np.ndarray, y: np.ndarray, letters: int) -> np.ndarray:
    """Length of the longest common subsequence of each row of ``x`` with that of ``y``: letter numbers from 1, padded with 0."""
    found = np.zeros(len(x), np.int64)
    nx, ny = (x > 0).sum(1), (y > 0).sum(1)
    words = (nx + 63) // 64
    order = np.lexsort((ny, words))
    order = order[(nx[order] > 0) & (ny[order] > 0)]
    while len(order):
        wide = words[order[0]]
        step = max(1, LCS_CELLS // int((letters + 1) * wide))
        now = order[: min(step, int((words[order] == wide).sum()))]
        order = order[len(now) :]
        found[now] = _lcs(x[now, : nx[now].max()], y[now, : ny[now].max()], letters, int(wide))
    return found


def _lcs(x: np.ndarray, y: np.ndarray, letters: int, words: int) -> np.ndarray:
    start = np.arange(len(x)) * (letters + 1)
    where = np.zeros((words, len(x) * (letters + 1)), np.uint64)
    for i, column in enumerate(np.ascontiguousarray(x.T)):
        where[i // 64, start + column] |= np.uint64(1 << i % 64)
    where[:, start] = 0
    state = np.full((words, len(x)), ~np.uint64(0))
    for column in np.ascontiguousarray(y.T):
        at = start + column
        carry = None
        for w in range(words):
            old, met = state[w], where[w].take(at)
            new = old + (old & met)
            over = new < old
            if carry is not None:
                new += carry
                over |= new < carry
            carry = over.astype(np.uint64)
            state[w] = new | (old & ~met)
    return words * 64 - np.bitwise_count(state).sum(0, dtype=np.int64)


def _without(codes: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """Rows of letter numbers without those that are ``gone``, closed up."""
    kept = (codes > 0) & ~gone
    sizes = kept.sum(1)
    closed = np.zeros((len(codes), int(sizes.max(initial=0))), codes.dtype)
    closed[np.arange(closed.shape[1]) < sizes[:, None]] = codes[kept]
    return closed


class Groups:
    """Numbers that are joined to groups; each is labelled with the smallest of its group."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def join(self, i: np.ndarray, j: np.ndarray) -> None:
        while True:
            a, b = self.label[i], self.label[j]
            apart = a != b
            if not apart.any():
                return
            i, j = i[apart], j[apart]
            np.minimum.at(self.label, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
            while (self.label[self.label] != self.label).any():
                self.label = self.label[self.label]


class BlockPair:
    """All pairs of a title of ``a`` and one of ``b``; ``own`` if both are the same block, whose pairs count once."""

    def __init__(self, a: Block, b: Block, own: bool, sort_threshold: float, set_threshold: float):
        self.units_a, self.units_b, self.own = a.units, b.units, own
        self.roots_a, self.roots_b = (side.units if side.roots is None else side.roots for side in (a, b))
        self.least_sort, self.least_set = sort_threshold - _EPS, set_threshold - _EPS
        tokens_a, tokens_b = ([list(dict.fromkeys(t.split())) for t in side.titles] for side in (a, b))
        words = _shared(tokens_a, tokens_b)
        shops = _shared(a.platforms, b.platforms)
        letters = np.unique(_code_points("".join([*a.titles, *b.titles, " "])))
        self.letters = len(letters)
        self.a, self.b = _Side(a, tokens_a, words, shops, letters), _Side(b, tokens_b, words, shops, letters)
        self.weights = np.array([len(w) + 1 for w in words] + [0], np.float32)
        self.compared = 0

    def _open(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Pairs that may reach a threshold, strip by strip: places in both blocks, size of the common tokens, which scores are open."""
        a, b = self.a, self.b
        for start in range(0, len(a.titles), STRIP):
            rows = slice(start, start + STRIP)
            same_shop = (a.shops[rows] @ b.shops.T) > 0
            other_shop = ~(same_shop & a.one_shop[rows, None] & b.one_shop) & (a.size[rows, None] > 0) & (b.size > 0)
            common = (a.held[rows] * self.weights) @ b.held.T
            total = (a.length[rows, None] + b.length).astype(np.float32)
            sort = same_shop & (200 * _overlap(a.sort_counts[:, rows], b.sort_counts).astype(np.float32) >= (self.least_sort - _ROUNDING) * total)
            least = np.float32(self.least_set - _ROUNDING)
            shorter = np.minimum(a.size[rows, None], b.size).astype(np.float32)
            # The common tokens come first in both texts, and alone are a text of their own.
            prefix = (common > 0) & (200 * (common - 1) >= least * (common + shorter - 2))
            letters = _overlap(a.set_counts[:, rows], b.set_counts).astype(np.float32)
            whole = 200 * (letters - 1) >= least * (a.size[rows, None] + b.size - 2).astype(np.float32)
            sets = other_shop & (prefix | whole)
            asked = self.units_a[rows, None] < self.units_b if self.own else np.ones(common.shape, bool)
            if a.rare is not None:
                asked &= (a.rare[rows] @ b.held.T > 0) | (a.held[rows] @ b.rare.T > 0)
            self.compared += int(asked.sum())
            either = asked & (sort | sets)
            i, j = np.nonzero(either)
            yield i + start, j, common[i, j].astype(np.int64), sort[i, j], sets[i, j]

    def _prefix_scores(self, i: np.ndarray, j: np.ndarray, common: np.ndarray) -> np.ndarray:
        shorter = np.minimum(self.a.size[i], self.b.size[j])
        return np.where(common > 0, 200.0 * (common - 1) / np.maximum(common + shorter - 2, 1), 0.0)

    def _sort_scores(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        total = self.a.length[i] + self.b.length[j]
        lcs = lcs_lengths(self.a.sort_codes[i], self.b.sort_codes[j], self.letters)
        return np.where(total > 0, 200.0 * lcs / np.maximum(total, 1), 100.0)

    def _set_scores(self, i: np.ndarray, j: np.ndarray, common: np.ndarray) -> np.ndarray:
        """Similarity of the whole texts, with their common tokens first."""
        a, b = self.a, self.b
        rest_a = _without(a.set_codes[i], b.held[j[:, None], a.word_at[i]] > 0)
        rest_b = _without(b.set_codes[j], a.held[i[:, None], b.word_at[j]] > 0)
        return 200.0 * (common + lcs_lengths(rest_a, rest_b, self.letters) - 1) / (a.size[i] + b.size[j] - 2)

    def _scores(self, i: np.ndarray, j: np.ndarray, common: np.ndarray, sort: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Both scores where they are open and reach their threshold, else NaN."""
        sort_score, set_score = np.full(len(i), np.nan), np.full(len(i), np.nan)
        long = self.a.long[i] | self.b.long[j]
        for n in np.flatnonzero(long):
            a, b = (side.titles[k] for side, k in ((self.a, i[n]), (self.b, j[n])))
            found = pair_scores(a, b, self.a.platforms[i[n]], self.b.platforms[j[n]], self.least_sort + _EPS, self.least_set + _EPS)
            sort_score[n], set_score[n] = (np.nan if s is None else s for s in found)
        n = np.flatnonzero(sort & ~long)
        sort_score[n] = self._sort_scores(i[n], j[n])
        n = np.flatnonzero(sets & ~long)
        set_score[n] = self._prefix_scores(i[n], j[n], common[n])
        n = n[set_score[n] < 100]
        set_score[n] = np.maximum(set_score[n], self._set_scores(i[n], j[n], common[n]))
        sort_score[sort_score < self.least_sort] = np.nan
        set_score[set_score < self.least_set] = np.nan
        return sort_score, set_score

    def matches(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Unit ids of all pairs that reach a threshold, with the scores that do."""
        for found in self._open():
            for part in _parts(found, 1 << 14):
                sort_score, set_score = self._scores(*part)
                kept = ~(np.isnan(sort_score) & np.isnan(set_score))
                yield self.units_a[part[0][kept]], self.units_b[part[1][kept]], sort_score[kept], set_score[kept]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of unit ids, fewer than there are units, that connect the same units as all matches."""
        ids, place = np.unique(np.concatenate([self.roots_a, self.roots_b]), return_inverse=True)
        at_a, at_b = place[: len(self.units_a)], place[len(self.units_a) :]
        groups = Groups(len(ids))
        for found in self._open():
            i, j, common, _, sets = found
            sure = sets & (self._prefix_scores(i, j, common) >= self.least_set)
            groups.join(at_a[i[sure]], at_b[j[sure]])
            left = tuple(x[~sure] for x in found)
            for part in _parts(left, 1 << 12):
                # Only pairs that nothing connects yet need a score.
                part = tuple(x[groups.label[at_a[part[0]]] != groups.label[at_b[part[1]]]] for x in part)
                sort_score, set_score = self._scores(*part)
                kept = ~(np.isnan(sort_score) & np.isnan(set_score))
                groups.join(at_a[part[0][kept]], at_b[part[1][kept]])
        joined = np.flatnonzero(groups.label != np.arange(len(ids)))
        return ids[joined], ids[groups.label[joined]]


def _parts(columns: tuple[np.ndarray, ...], size: int) -> Iterator[tuple[np.ndarray, ...]]:
    for start in range(0, len(columns[0]), size):
        yield tuple(c[start : start + size] for c in columns)


_MATCHES = pa.schema([("unit_a", pa.int64()), ("unit_b", pa.int64()), ("sort_score", pa.float64()), ("set_score", pa.float64())])
_LINKS = pa.schema([("unit_a", pa.int64()), ("unit_b", pa.int64()), ("compared", pa.int64())])


def _block(members: pa.ListScalar) -> Block:
    rows = members.values
    rare = rows.field("rare").to_pylist() if rows.type.get_field_index("rare") >= 0 else None
    roots = rows.field("root").to_numpy() if rows.type.get_field_index("root") >= 0 else None
    return Block(rows.field("unit").to_numpy(), rows.field("ts").to_pylist(), rows.field("plats").to_pylist(), rare, roots)


def _for_each_pair(found_in: Callable[[BlockPair], list[pa.Table]], schema: pa.Schema, thresholds: tuple[float, float]) -> Callable[[pa.Table], pa.Table]:
    def run(pairs: pa.Table) -> pa.Table:
        found = [schema.empty_table()]
        for a, b, own in zip(pairs["members_a"], pairs["members_b"], pairs["own"]):
            found += found_in(BlockPair(_block(a), _block(b), own.as_py(), *thresholds))
        return pa.concat_tables(found)

    return run


def block_matches(sort_threshold: float, set_threshold: float) -> Callable[[pa.Table], pa.Table]:
    """``applyInArrow`` function: pairs of blocks in, all matches out, with the scores that pass."""

    def matches(pair: BlockPair) -> list[pa.Table]:
        return [pa.table([x, y, *(pa.array(s, from_pandas=True) for s in scores)], schema=_MATCHES) for x, y, *scores in pair.matches()]

    return _for_each_pair(matches, _MATCHES, (sort_threshold, set_threshold))


def block_links(sort_threshold: float, set_threshold: float) -> Callable[[pa.Table], pa.Table]:
    """``applyInArrow`` function: pairs of blocks in, links out, and a row without units for the number of pairs ``compared``."""

    def links(pair: BlockPair) -> list[pa.Table]:
        x, y = pair.links()
        return [pa.table([x, y, pa.nulls(len(x), pa.int64())], schema=_LINKS), pa.table([[None], [None], [pair.compared]], schema=_LINKS)]

    return _for_each_pair(links, _LINKS, (sort_threshold, set_threshold))
