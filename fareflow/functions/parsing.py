"""Column expressions that parse the raw fare text fields.

Every function takes and returns a ``Column`` and is built only from Spark's
native functions, so the parsing runs inside whole-stage code generation and is
pushed through projections by Catalyst. Bad input gives NULL; nothing raises,
whatever the session's ANSI setting, because only ``try_*`` conversions are used.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fixed booking day of the scraped fare data; lead days count from it.
BOOKING_DATE = _dt.date(2023, 1, 15)
# Journey dates accepted by the modelling parser lie strictly inside this window.
JOURNEY_WINDOW = (_dt.date(2023, 1, 15), _dt.date(2023, 3, 20))

# Whitespace stripped around a company name: space, tab, newline, carriage
# return, form feed and vertical tab.
_EDGE_SPACE = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"
_DIGITS = r"^[0-9]+\z"
_CLOCK = r"^([0-9]{2}):([0-9]{2})\z"

# Day-part labels by 6-hour bucket of the hour, [0,6) first.
MODELLING_DAY_PARTS = ("Night", "Morning", "Afternoon", "Evening")
MODEL_DAY_PARTS = ("Early Morning", "Morning", "Mid Day", "Night")

# Modelling parser: accepted journey-date layouts, tried in this order, as
# (pattern, group index of day, month, year).
JOURNEY_DATE_LAYOUTS = (
    (r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\z", 1, 2, 3),  # d-M-yyyy
    (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", 1, 2, 3),  # d/M/yyyy
    (r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\z", 2, 1, 3),  # M-d-yyyy
    (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z", 3, 2, 1),  # yyyy-M-d
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int(c: Column | str) -> Column:
    """Digits-only text to int; anything else, or an overflow, is NULL."""
    c = _col(c)
    return F.when(c.rlike(_DIGITS), c.try_cast("int"))


def make_timestamp(year: Column, month: Column, day: Column,
                   hour: Column | int = 0, minute: Column | int = 0) -> Column:
    """Wall-clock timestamp without zone; NULL for an impossible date or time."""
    h = hour if isinstance(hour, Column) else F.lit(hour)
    m = minute if isinstance(minute, Column) else F.lit(minute)
    return F.try_make_timestamp_ntz(year, month, day, h, m, F.lit(0))


def newline_part(c: Column | str, position: int) -> Column:
    """Part ``position`` (from 1) of a newline-packed field, verbatim; NULL if absent."""
    return F.get(F.split(_col(c), "\n"), position - 1)


def strip_whitespace(c: Column | str) -> Column:
    """Remove surrounding white space, tabs and newlines included."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def remove_control_chars(c: Column | str) -> Column:
    """Delete every newline and tab, leaving no gap."""
    return F.translate(_col(c), "\n\t", "")


def parse_price(c: Column | str) -> Column:
    """Rupee text with digit-group commas (``1,05,000``) to int."""
    return to_int(F.translate(_col(c), ",", ""))


def duration_parts(c: Column | str) -> tuple[Column, Column]:
    """Hours and minutes of ``<digits>h <digits>m``; both NULL unless both parts appear."""
    c = _col(c)
    h = F.regexp_extract(c, r"([0-9]+)h", 1)
    m = F.regexp_extract(c, r"([0-9]+)m", 1)
    both = (h != "") & (m != "")
    return (F.when(both, h.try_cast("bigint")), F.when(both, m.try_cast("bigint")))


def duration_minutes(c: Column | str) -> Column:
    """Exact flight minutes, 60 h + m; NULL unless both parts are present."""
    h, m = duration_parts(c)
    return F.try_add(F.try_multiply(h, F.lit(60)), m).try_cast("int")


def duration_hours(c: Column | str) -> Column:
    """Flight hours rounded to 2 places; NULL unless both parts are present."""
    h, m = duration_parts(c)
    return F.round(h.cast("double") + m.cast("double") / 60.0, 2)


def duration_hours_lenient(c: Column | str, places: int | None = 2) -> Column:
    """Hours of a request duration: either part may be absent and counts as 0.

    ``2h 5m``, ``02h 05m``, ``3h``, ``125m``; bare digits (``125``) carry no
    unit and give 0.0. NULL input stays NULL.
    """
    c = _col(c)
    h = F.regexp_extract(c, r"([0-9]+)\s*h", 1)
    m = F.regexp_extract(c, r"([0-9]+)\s*m", 1)
    hours = (F.coalesce(F.when(h != "", h.try_cast("double")), F.lit(0.0))
             + F.coalesce(F.when(m != "", m.try_cast("double")), F.lit(0.0)) / 60.0)
    hours = F.when(c.isNotNull(), hours)
    return F.round(hours, places) if places is not None else hours


def split_date_parts(c: Column | str) -> tuple[Column, Column, Column]:
    """The first three parts of a date split on ``-`` or ``/``, as ints (NULL when
    a part is missing or not all digits)."""
    parts = F.split(_col(c), "[-/]")
    return tuple(to_int(F.get(parts, i)) for i in range(3))


def date_from_parts(a: Column, b: Column, c: Column, year_floor: int = 2000, max_month: int = 5) -> Column:
    """Warehouse reading of split date parts a, b, c: day is c if a > ``year_floor``
    else a; year is a if c < ``year_floor`` else c; month is b, except that when
    b > ``max_month`` day and month swap. NULL when the date does not exist.

    Pass named columns (see :func:`split_date_parts`) so each part is parsed once.
    """
    day = F.when(a > year_floor, c).otherwise(a)
    year = F.when(c < year_floor, a).otherwise(c)
    swap = b > max_month
    return make_timestamp(year, F.when(swap, day).otherwise(b), F.when(swap, b).otherwise(day)).cast("date")


def reorder_date_parts(c: Column | str, year_floor: int = 2000, max_month: int = 5) -> Column:
    """Warehouse reading of a journey date text (see :func:`date_from_parts`)."""
    return date_from_parts(*split_date_parts(c), year_floor=year_floor, max_month=max_month)


def journey_date_candidates(c: Column | str) -> list[Column]:
    """One candidate date per layout of ``JOURNEY_DATE_LAYOUTS``; NULL where the
    text does not have that layout or the date does not exist."""
    c = _col(c)
    out = []
    for pattern, di, mi, yi in JOURNEY_DATE_LAYOUTS:
        d, m, y = (F.regexp_extract(c, pattern, g).try_cast("int") for g in (di, mi, yi))
        out.append(F.when(c.rlike(pattern), make_timestamp(y, m, d).cast("date")))
    return out


def first_in_window(candidates: list[Column], lo: _dt.date = JOURNEY_WINDOW[0],
                    hi: _dt.date = JOURNEY_WINDOW[1]) -> Column:
    """The first candidate strictly between ``lo`` and ``hi``; pass named columns."""
    return F.coalesce(*[F.when((d > F.lit(lo)) & (d < F.lit(hi)), d) for d in candidates])


def parse_date_in_window(c: Column | str, lo: _dt.date = JOURNEY_WINDOW[0],
                         hi: _dt.date = JOURNEY_WINDOW[1]) -> Column:
    """Modelling reading of a journey date: the first layout of ``JOURNEY_DATE_LAYOUTS``
    whose date exists and lies strictly between ``lo`` and ``hi``; else NULL."""
    return first_in_window(journey_date_candidates(c), lo, hi)


def clock_parts(c: Column | str) -> tuple[Column, Column]:
    """Hour and minute of an ``HH:mm`` clock as ints (range not checked)."""
    c = _col(c)
    ok = c.rlike(_CLOCK)
    return (F.when(ok, F.regexp_extract(c, _CLOCK, 1).try_cast("int")),
            F.when(ok, F.regexp_extract(c, _CLOCK, 2).try_cast("int")))


def valid_clock(c: Column | str) -> Column:
    """True when ``c`` is an existing ``HH:mm`` time of day."""
    h, m = clock_parts(c)
    return F.coalesce((h < 24) & (m < 60), F.lit(False))


def at_clock(date: Column, clock: Column | str) -> Column:
    """``date`` at the ``HH:mm`` ``clock``; NULL if either is missing or invalid."""
    h, m = clock_parts(clock)
    return make_timestamp(F.year(date), F.month(date), F.dayofmonth(date), h, m)


def departure_timestamp(date: Column, clock: Column | str, midnight_fallback: bool = False) -> Column:
    """Departure wall-clock time. A missing or invalid clock gives NULL, or midnight
    of ``date`` when ``midnight_fallback`` is set."""
    ts = at_clock(date, clock)
    if midnight_fallback:
        ts = F.coalesce(ts, date.cast("timestamp_ntz"))
    return ts


def add_minutes(ts: Column, minutes: Column) -> Column:
    """``ts`` plus a whole number of minutes."""
    return F.timestamp_add("MINUTE", minutes, ts)


def arrival_with_rollover(dep: Column, minutes: Column, clock: Column | str,
                          clock_is_timestamp: bool = False) -> Column:
    """Arrival: departure plus ``minutes`` if known; else the arrival clock on the
    departure date, one day later if strictly earlier than the departure.
    With ``clock_is_timestamp`` the clock is already placed on the departure date."""
    same_day = _col(clock) if clock_is_timestamp else at_clock(dep.cast("date"), clock)
    rolled = F.when(same_day < dep, F.timestamp_add("DAY", F.lit(1), same_day)).otherwise(same_day)
    return F.when(minutes.isNotNull(), add_minutes(dep, minutes)).otherwise(rolled)


def minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end`` (both wall-clock timestamps without
    zone), from calendar days, hours and minutes only, so the session time
    zone and its daylight-saving shifts play no part."""
    def of_day(ts: Column) -> Column:
        return F.hour(ts) * 60 + F.minute(ts)
    days = F.datediff(end.cast("date"), start.cast("date"))
    return (days * 1440 + of_day(end) - of_day(start)).try_cast("int")


def backfill_duration(minutes: Column, dep: Column, arr: Column) -> Column:
    """Known flight minutes, else arrival minus departure in whole minutes."""
    return F.coalesce(minutes, minutes_between(dep, arr))


def minutes_to_hours(c: Column | str, places: int = 2) -> Column:
    """Whole minutes as hours rounded to ``places`` (exact minutes never tie)."""
    return F.round(_col(c) / 60.0, places)


def days_till_journey(dep: Column, booking: _dt.date = BOOKING_DATE) -> Column:
    """Calendar days from the booking day to the departure day; may be negative."""
    return F.datediff(dep.cast("date"), F.lit(booking))


def day_part(ts: Column, labels: tuple[str, ...] = MODELLING_DAY_PARTS) -> Column:
    """Label of the 6-hour bucket holding the hour of ``ts``."""
    return F.get(F.array(*[F.lit(x) for x in labels]), F.floor(F.hour(ts) / 6).cast("int"))


def hour_label(ts: Column) -> Column:
    """Two-digit hour ``00`` to ``23`` of a timestamp."""
    return F.lpad(F.hour(ts).cast("string"), 2, "0")


def stops_to_number(c: Column | str) -> Column:
    """``non-stop`` 0, ``1-stop`` 1, ``2+-stop`` 2; any other label NULL."""
    c = _col(c)
    return (F.when(c == "non-stop", 0).when(c == "1-stop", 1).when(c == "2+-stop", 2))


def record_id(*cols: Column | str) -> Column:
    """Stable 32-hex id of a tuple of text fields.

    Each field is written as ``<byte length>:<text>|`` or ``N|`` for NULL before
    hashing, so the encoding is unambiguous whatever the text holds.
    """
    pieces = []
    for c in cols:
        c = _col(c)
        pieces.append(F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c, F.lit("|")),
                                 F.lit("N|")))
    return F.md5(F.concat(*pieces))
