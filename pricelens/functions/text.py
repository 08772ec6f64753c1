"""Text column functions: stripping, platform names, links, noise flags, signatures.

All functions take and return ``Column`` objects and stay JVM-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point Python treats as white space (str.isspace); titles are
# stripped of exactly these, which is wider than Spark's trim (space only).
WHITESPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
WS_CLASS = "[" + WHITESPACE + "]"

# Terms that mark a title as not a laptop (cleaning job), lower case.
NOISE_TERMS = ("monitor", "tablet", "impresora", "all in one", "ipad", "tab", "multifunción", "smart monitor")
# The analysis notebook's variant: the same list without the multifunction term.
NOISE_TERMS_VARIANT = ("monitor", "tablet", "impresora", "all in one", "ipad", "tab", "smart monitor")

UNKNOWN_PLATFORM = "Desconocida"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def safe_text(c: Column | str) -> Column:
    """Strip surrounding white space; empty text becomes null."""
    return F.nullif(strip_ws(c), F.lit(""))


def normalize_platform(c: Column | str) -> Column:
    """Map scraper platform spellings to standard shop names.

    Tests are on the stripped, lower-cased value, in this order: amazon,
    pccomponentes, mediamarkt, elcorteingles / 'el corte ingles'. Anything else
    keeps its stripped spelling; null or blank becomes 'Desconocida'.
    """
    stripped = strip_ws(c)
    t = F.lower(stripped)
    return (
        F.when(_col(c).isNull(), F.lit(UNKNOWN_PLATFORM))
        .when(t.contains("amazon"), F.lit("Amazon"))
        .when(t.contains("pccomponentes"), F.lit("PcComponentes"))
        .when(t.contains("mediamarkt"), F.lit("MediaMarkt"))
        .when(t.contains("elcorteingles") | t.contains("el corte ingles"), F.lit("ElCorteIngles"))
        .when(stripped == "", F.lit(UNKNOWN_PLATFORM))
        .otherwise(stripped)
    )


def absolutize_url(link: Column | str, base: Column | str) -> Column:
    """Make a link absolute against a base address.

    Blank links give null; 'http…' links and links without a base are kept;
    '/x' becomes base + '/x'; other text becomes base + '/' + text.
    """
    h = safe_text(link)
    b = F.regexp_replace(_col(base), "/+$", "")
    return (
        F.when(h.isNull(), F.lit(None).cast("string"))
        .when(h.startswith("http"), h)
        .when(_col(base).isNull(), h)
        .when(h.startswith("/"), F.concat(b, h))
        .otherwise(F.concat(b, F.lit("/"), h))
    )


def link_ok(link: Column | str) -> Column:
    """True when a link is present and, stripped, starts with 'http'."""
    return F.coalesce(strip_ws(link).startswith("http"), F.lit(False))


def is_laptop(name: Column | str, terms: Sequence[str] = NOISE_TERMS) -> Column:
    """False when the lower-cased title contains any noise term; null titles count as laptops, and without terms all do.

    One lower-casing and one scan of an alternation of quoted terms: the
    cleaning filter inlines this expression, so it must not repeat pieces.
    """
    if not terms:
        return F.lit(True)
    pattern = "|".join(r"\Q" + t + r"\E" for t in terms)
    return F.when(_col(name).isNull(), F.lit(True)).otherwise(~F.lower(_col(name)).rlike(pattern))


def signature(name: Column | str, length: int = 90) -> Column:
    """Title signature: lower case, white-space runs as one space, first ``length`` characters."""
    return F.substring(F.regexp_replace(F.lower(_col(name)), WS_CLASS + "+", " "), 1, length)
