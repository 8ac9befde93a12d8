"""Calendar attributes derived from a date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names, Monday first, in English and in unaccented Spanish.
DAY_NAMES_EN = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
DAY_NAMES_ES = ["Lunes", "Martes", "Miercoles", "Jueves", "Viernes", "Sabado", "Domingo"]

SNAPSHOT_TIME = "14:00:00"


def day_name(d: Column, names: list[str] = DAY_NAMES_EN) -> Column:
    """Weekday name from a Monday-first list (``weekday`` is 0 for Monday)."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), F.weekday(d) + 1)


def is_weekend(d: Column) -> Column:
    """Saturday or Sunday, from the date itself."""
    return F.weekday(d) >= 5


def period_label(d: Column) -> Column:
    return F.when(is_weekend(d), F.lit("Weekend")).otherwise(F.lit("Weekday"))


def business_date(ts: Column, zone: str) -> Column:
    """The calendar date of an instant in the business time zone, whatever the session's zone is."""
    return F.to_date(F.convert_timezone(None, F.lit(zone), ts.cast("timestamp_ntz")))


def calendar_columns(d: Column, names: list[str] = DAY_NAMES_EN) -> dict[str, Column]:
    return {
        "snapshot_time": F.lit(SNAPSHOT_TIME),
        "day_name": day_name(d, names),
        "month": F.month(d),
        "year": F.year(d),
    }
