"""Title normalisation and token similarities for entity resolution.

``ratio(s, t) = 100 * 2 * LCS(s, t) / (|s| + |t|)`` over code points (two
empty strings score 100). ``token_sort`` compares the sorted-token strings;
``token_set`` forgives extra words (see ``token_set_ratio``). The LCS length
is computed with the bit-parallel method of Allison-Dix / Hyyrö over Python
integers, one word per title.

Only the pieces Spark cannot express natively live here: the Unicode NFD
normalisation and the LCS-based scores of one pair. Titles are normalised in
Arrow batches; ``title_blocks`` scores many pairs at once.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, StringType

from pricelens.session import ship_package

# Whole words removed from titles before matching (shop boilerplate, colours, connectivity).
STOPWORDS = (
    "portatil", "laptop", "notebook", "ordenador",
    "windows", "home", "pro", "professional", "edition",
    "negro", "plata", "gris", "blanco", "azul", "rojo",
    r"wi.?fi", "bluetooth", "hdmi", "thunderbolt",
    "rgb", r"e.shutter",
)
# Characters replaced by a space before matching.
NOISE_CHARS = "\"'´`()[]{}|\\@#$%^&*+=<>?/"

_STOP_RE = re.compile(r"\b(?:" + "|".join(STOPWORDS) + r")\b", re.IGNORECASE)
_NOISE_TABLE = {ord(c): " " for c in NOISE_CHARS}
_SPACES = re.compile(r"\s+")


def normalize_title(name: str | None, stopwords: re.Pattern = _STOP_RE) -> str | None:
    """NFD, drop combining marks, lower-case, noise characters and stopwords to spaces, collapse spaces."""
    if name is None:
        return None
    decomposed = unicodedata.normalize("NFD", name)
    text = "".join(ch for ch in decomposed if unicodedata.category(ch) != "Mn").lower()
    text = text.translate(_NOISE_TABLE)
    text = stopwords.sub(" ", text)
    return _SPACES.sub(" ", text).strip()


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence of code points (bit-parallel)."""
    if not a or not b:
        return 0
    if len(a) < len(b):
        a, b = b, a
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    row = full
    for ch in b:
        m = masks.get(ch)
        if m:
            u = row & m
            row = ((row + u) | (row - u)) & full
    return len(a) - bin(row).count("1")


def ratio(a: str, b: str) -> float:
    total = len(a) + len(b)
    if total == 0:
        return 100.0
    return 200.0 * lcs_length(a, b) / total


def token_sort_ratio(a: str, b: str) -> float:
    """Ratio of the two strings with their white-space tokens sorted by code point."""
    return ratio(" ".join(sorted(a.split())), " ".join(sorted(b.split())))


def token_set_ratio(a: str, b: str) -> float:
    """Token-set similarity: 100 when one token set contains the other, else the best of
    ratio(I+D1, I+D2), ratio(I, I+D1), ratio(I, I+D2) with I the shared sorted tokens."""
    ta, tb = set(a.split()), set(b.split())
    if not ta or not tb:
        return 0.0
    inter = " ".join(sorted(ta & tb))
    d1 = " ".join(sorted(ta - tb))
    d2 = " ".join(sorted(tb - ta))
    if inter and (not d1 or not d2):
        return 100.0
    s1 = f"{inter} {d1}" if inter else d1
    s2 = f"{inter} {d2}" if inter else d2
    best = ratio(s1, s2)
    if inter:
        best = max(best, ratio(inter, s1), ratio(inter, s2))
    return best


def char_overlap(a: str, b: str) -> int:
    """Size of the multiset intersection of the characters: an upper bound of the LCS length."""
    return sum(min(a.count(ch), b.count(ch)) for ch in set(a).intersection(b))


def pair_scores(ts_a: str, ts_b: str, plats_a, plats_b, sort_threshold: float, set_threshold: float,
                eps: float = 1e-9) -> tuple[float | None, float | None]:
    """Scores of one title pair that reach their threshold, else None.

    ``ts_a``/``ts_b`` are sorted-token titles. token_sort applies when the
    platform lists share a platform; token_set when some pair of platforms
    differs. Length, character-count and prefix bounds settle most pairs;
    the LCS runs only where a score is still open. token_set uses I (shared tokens), D1, D2:
    ratio(I, I+D) is exact from lengths (I is a prefix), and
    ratio(I+D1, I+D2) = 200 (|I| + 1 + LCS(D1, D2)) / total.
    """
    sort_score = set_score = None
    shared = set(plats_a) & set(plats_b)
    if shared:
        la, lb = len(ts_a), len(ts_b)
        tot = la + lb
        if tot == 0 or ts_a == ts_b:
            sort_score = 100.0
        elif 200.0 * min(la, lb) / tot >= sort_threshold - eps and 200.0 * char_overlap(ts_a, ts_b) / tot >= sort_threshold - eps:
            s = 200.0 * lcs_length(ts_a, ts_b) / tot
            sort_score = s if s >= sort_threshold - eps else None
    cross = not (len(plats_a) == 1 and len(plats_b) == 1 and plats_a[0] == plats_b[0])
    if cross:
        ta, tb = set(ts_a.split()), set(ts_b.split())
        if ta and tb:
            inter = " ".join(sorted(ta & tb))
            d1 = " ".join(sorted(ta - tb))
            d2 = " ".join(sorted(tb - ta))
            if inter and (not d1 or not d2):
                best = 100.0
            else:
                li, l1, l2 = len(inter), len(d1), len(d2)
                cp = li + 1 if inter else 0
                ls1, ls2 = cp + l1, cp + l2
                prefix = max(200.0 * li / (li + ls1), 200.0 * li / (li + ls2)) if inter else 0.0
                total = ls1 + ls2
                r1_ub = 100.0 if total == 0 else 200.0 * (cp + min(l1, l2)) / total
                best = prefix
                if r1_ub > prefix and r1_ub >= set_threshold - eps:
                    r1_ub = 200.0 * (cp + char_overlap(d1, d2)) / total
                if r1_ub > prefix and r1_ub >= set_threshold - eps:
                    best = max(prefix, 200.0 * (cp + lcs_length(d1, d2)) / total)
            set_score = best if best >= set_threshold - eps else None
    return sort_score, set_score


# ------------------------------------------------------------- Arrow UDFs

@pandas_udf(StringType())
def normalize_title_udf(names: pd.Series) -> pd.Series:
    return names.map(normalize_title, na_action="ignore")


def token_sort_score_udf(query_norm: str):
    ship_package()

    @pandas_udf(DoubleType())
    def score(names: pd.Series) -> pd.Series:
        return names.map(lambda s: token_sort_ratio(s, query_norm))

    return score


def token_set_score_udf(query_norm: str):
    ship_package()

    @pandas_udf(DoubleType())
    def score(names: pd.Series) -> pd.Series:
        return names.map(lambda s: token_set_ratio(s, query_norm))

    return score


def normalize_name(c: Column | str) -> Column:
    """Normalised title column (Arrow UDF; apply to distinct titles)."""
    ship_package()
    return normalize_title_udf(F.col(c) if isinstance(c, str) else c)


def sorted_tokens(norm: Column) -> Column:
    """Tokens sorted by code point, joined by single spaces ('' for an empty title)."""
    return F.array_join(F.array_sort(F.split(norm, " ")), " ")


def token_set(norm: Column) -> Column:
    """Sorted distinct non-empty tokens."""
    return F.array_sort(F.array_distinct(F.filter(F.split(norm, " "), lambda t: t != "")))
