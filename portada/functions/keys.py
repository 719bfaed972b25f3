"""Snapshot dates and raw store keys.

A front page snapshot is stored under ``headlines/raw/{periodico}-{YYYY-MM-DD}.html``; the key is
the only place the source and the day are recorded, so parsing it back must be exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RAW_PREFIX = "headlines/raw/"
HTML_SUFFIX = ".html"

# The date part of a key: four-digit year, one- or two-digit month and day.
_DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def snapshot_date(ts: Column) -> Column:
    """``YYYY-MM-DD`` text of the UTC day of ``ts``: the day a snapshot is filed under."""
    return F.date_format(utc_date(ts), "yyyy-MM-dd")


def raw_key(periodico: Column, day_text: Column) -> Column:
    """Store key of the snapshot of ``periodico`` on ``day_text`` (``YYYY-MM-DD``)."""
    return F.concat(F.lit(RAW_PREFIX), periodico, F.lit("-"), day_text, F.lit(HTML_SUFFIX))


def parse_raw_key(key: Column) -> tuple[Column, Column]:
    """Return ``(periodico, fecha)`` parsed from a store key.

    The file name is the text after the last ``/`` with every ``.html`` removed.  The source is
    the text before the first ``-`` (the whole name when there is none); everything after it must
    be a real calendar date ``yyyy-M-d``, or ``fecha`` is null.  A source whose name holds a ``-``
    therefore never parses, matching how the keys were always read.
    """
    name = F.replace(F.substring_index(key, "/", -1), F.lit(HTML_SUFFIX), F.lit(""))
    periodico = F.substring_index(name, "-", 1)
    dash = F.instr(name, "-")
    rest = F.when(dash > 0, F.substring(name, dash + 1, 1 << 30))
    parsed = F.try_to_date(rest, "yyyy-M-d")
    fecha = F.when(rest.rlike(_DATE_TEXT) & (F.year(parsed) >= 1), parsed)
    return periodico, fecha


def partition_columns(fecha: Column) -> tuple[Column, Column, Column]:
    """Zero-padded ``year``, ``month`` and ``day`` strings of a date, for partition paths."""
    return (F.date_format(fecha, "yyyy"), F.date_format(fecha, "MM"), F.date_format(fecha, "dd"))
