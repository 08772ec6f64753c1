"""Scrape-time column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.text import _col, strip_ws

SCRAPE_TIME_FORMAT = "yyyy-MM-dd HH:mm"
_SCRAPE_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$"


def parse_scrape_time(c: Column | str) -> Column:
    """Read 'YYYY-MM-DD HH:MM' (seconds 0) after stripping white space.

    Any other layout, or an impossible date or time, gives null.
    """
    t = strip_ws(c)
    return F.when(t.rlike(_SCRAPE_TIME_SHAPE), F.try_to_timestamp(t, F.lit(SCRAPE_TIME_FORMAT)))


def date_parts(ts: Column | str) -> dict[str, Column]:
    """Year, month and day-of-month columns of a timestamp."""
    t = _col(ts)
    return {"anio": F.year(t), "mes": F.month(t), "dia": F.dayofmonth(t)}


def format_stamp(ts: Column | str) -> Column:
    """File-name stamp 'YYYYMMDD_HHMM'."""
    return F.date_format(_col(ts), "yyyyMMdd_HHmm")


def format_scrape_time(ts: Column | str) -> Column:
    """Scrape-time text 'YYYY-MM-DD HH:MM'."""
    return F.date_format(_col(ts), SCRAPE_TIME_FORMAT)
