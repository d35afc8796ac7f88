"""Text helpers used by the silver tables and the narratives."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_word(name: Column) -> Column:
    """Text after the last space (the whole text when there is none)."""
    return F.substring_index(name, " ", -1)


def before_last_word(name: Column) -> Column:
    """Text before the last space; NULL when the name has no space."""
    return F.when(F.instr(name, " ") > 0, F.regexp_extract(name, r"^(.*) [^ ]*$", 1))


def season_label(season: Column) -> Column:
    """Eight-digit season id to a short label: 20242025 -> 2024-25."""
    s = season.cast("string")
    return F.when(season.isNotNull(), F.concat(F.substring(s, 1, 4), F.lit("-"), F.substring(s, 7, 2)))


def clock_minutes(mmss: Column) -> Column:
    """Minutes of an "MM:SS" clock reading, NULL when not of that form."""
    return F.when(mmss.rlike(r"^\s*\d+:"), F.regexp_extract(mmss, r"^\s*(\d+):", 1).cast("int"))


def long_date(d: Column) -> Column:
    """Date in words, e.g. March 05, 2025."""
    return F.date_format(d, "MMMM dd, yyyy")


def utc_time(at: dt.datetime | None) -> Column:
    """A time without zone as a literal. It is passed as text, because a
    datetime would be read in the time zone of the machine that builds the query."""
    return F.lit(None if at is None else at.isoformat(sep=" ")).cast("timestamp_ntz")
