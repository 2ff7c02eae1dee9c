"""Legacy load folder names: ``carga_DD_MM_YYYY`` to and from a date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def load_stamp(d: Column, base: str = "carga") -> Column:
    """2026-10-05 gives 'carga_05_10_2026'."""
    return F.concat(F.lit(base + "_"), F.date_format(d, "dd_MM_yyyy"))


def parse_stamp(stamp: Column, base: str = "carga") -> Column:
    """The date a stamp names; null for any text not of that exact shape."""
    shaped = stamp.rlike("^" + base + r"_[0-9]{2}_[0-9]{2}_[0-9]{4}\z")
    return F.when(shaped, F.try_to_date(F.substring(stamp, len(base) + 2, 10), "dd_MM_yyyy"))
