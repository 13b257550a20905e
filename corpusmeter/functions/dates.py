"""Calendar dates of instants in a named zone, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Zone names whose meaning differs from the IANA database: "EST" is a fixed
# offset of five hours west of UTC with no daylight saving.
FIXED_ZONES = {"EST": "-05:00"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _zone(zone) -> Column:
    z = F.lit(zone) if isinstance(zone, str) else _col(zone)
    expr = z
    for name, offset in FIXED_ZONES.items():
        expr = F.when(z == name, F.lit(offset)).otherwise(expr)
    return expr


def date_in_zone(ts, zone) -> Column:
    """Calendar date of an instant as seen in ``zone`` (string or Column).

    The instant is shifted by the zone's offset and the day is taken from the
    shifted epoch value, so the session time zone does not matter."""
    shifted = F.from_utc_timestamp(_col(ts), _zone(zone))
    days = F.floor(F.unix_micros(shifted) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def run_date(as_of=None) -> Column:
    """The date stamped on every row of a run: ``as_of`` if given, else today's date.

    ``current_date`` is folded to one literal per query, so every row of a run
    gets the same date."""
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")
