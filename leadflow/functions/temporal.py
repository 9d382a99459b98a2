"""Wall clocks, instants, durations and mixed-format timestamps.

Feeds record local wall-clock times (US Central). A wall clock is kept as
``TIMESTAMP_NTZ``; an instant is a ``TIMESTAMP``. The conversions below do not
depend on ``spark.sql.session.timeZone``: they go through epoch microseconds
and explicit zone names, so results are the same on every cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTRAL = "America/Chicago"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock_to_instant(wall: Column | str, tz: str = CENTRAL) -> Column:
    """Read a ``TIMESTAMP_NTZ`` wall clock in zone ``tz`` as an instant.

    A wall clock inside a spring-forward gap moves forward by the gap; one
    inside a fall-back overlap takes the earlier instant. Use
    :func:`with_clock_change` to find such values first.
    """
    as_utc = F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), _col(wall)))
    return F.to_utc_timestamp(as_utc, tz)


def instant_to_wall_clock(ts: Column | str, tz: str = CENTRAL) -> Column:
    """The ``TIMESTAMP_NTZ`` wall clock of an instant in zone ``tz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(F.from_utc_timestamp(_col(ts), tz)), F.expr(_EPOCH_NTZ))


def with_clock_change(df, wall: str, out: str, tz: str = CENTRAL):
    """Add ``out``: 'nonexistent' for a wall clock in a spring-forward gap of
    ``tz``, 'ambiguous' for one in a fall-back overlap, else NULL.

    A gap time does not survive the round trip to an instant and back. An
    overlap time is reached again one hour after (or before) its first
    instant. Each conversion is its own column so that it is computed once.
    The result is exploded from an array of one: the optimizer would copy all
    conversions, and the parsing of ``wall`` with each, into a filter on it.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    inst, back, plus, minus = (f"_{out}_{n}" for n in ("inst", "back", "plus", "minus"))
    step = (df.withColumn(inst, wall_clock_to_instant(F.col(wall), tz))
              .withColumn(back, instant_to_wall_clock(F.col(inst), tz))
              .withColumn(plus, instant_to_wall_clock(F.col(inst) + hour, tz))
              .withColumn(minus, instant_to_wall_clock(F.col(inst) - hour, tz)))
    w = F.col(wall)
    kind = (F.when(F.col(back) != w, F.lit("nonexistent"))
             .when((F.col(plus) == w) | (F.col(minus) == w), F.lit("ambiguous")))
    return step.withColumn(out, F.explode(F.array(kind))).drop(inst, back, plus, minus)


# Wall-clock text layouts: (regex, role of each capture group). Roles are
# y, mo, d, h, mi, s and ampm; a missing seconds group means 0.
ISO_SECONDS = (r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})$",
               ("y", "mo", "d", "h", "mi", "s"))
ISO_SPACE_SECONDS = (r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$",
                     ("y", "mo", "d", "h", "mi", "s"))
ISO_T_SECONDS = (r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})$",
                 ("y", "mo", "d", "h", "mi", "s"))
ISO_MINUTES = (r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2})$",
               ("y", "mo", "d", "h", "mi"))
US_12H_SECONDS = (r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) ([AP]M)$",
                  ("mo", "d", "y", "h", "mi", "s", "ampm"))
US_24H_MINUTES = (r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$",
                  ("mo", "d", "y", "h", "mi"))
LOG_STAMP = (r"^(\d{4})\.(\d{2})\.(\d{2})/(\d{2})\.(\d{2})\.(\d{2})$",
             ("y", "mo", "d", "h", "mi", "s"))
HISTORY_MINUTE = (r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2})",
                  ("y", "mo", "d", "h", "mi"))

ISO_DATE = (r"^(\d{4})-(\d{2})-(\d{2})$", ("y", "mo", "d"))
US_DATE = (r"^(\d{1,2})/(\d{1,2})/(\d{4})$", ("mo", "d", "y"))
US_DATE_PADDED = (r"^(\d{2})/(\d{2})/(\d{4})$", ("mo", "d", "y"))


def _parts(text: Column, layout) -> dict[str, Column]:
    pattern, roles = layout
    return {role: F.regexp_extract(text, pattern, i + 1) for i, role in enumerate(roles)}


# Layouts Spark's own timestamp text cast reads exactly once the shape is
# checked: a regex test and one cast replace six extractions.
_CASTABLE = {ISO_SECONDS[0], ISO_SPACE_SECONDS[0], ISO_T_SECONDS[0]}


def _wall_clock_one(text: Column, layout) -> Column:
    pattern, _ = layout
    if pattern in _CASTABLE:
        return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))
    p = _parts(text, layout)
    hour = p["h"].cast("int")
    if "ampm" in p:
        hour = F.when(hour > 12, F.lit(None).cast("int")).otherwise(
            (hour % 12) + F.when(p["ampm"] == "PM", 12).otherwise(0))
    secs = p["s"].cast("int") if "s" in p else F.lit(0)
    value = F.try_make_timestamp_ntz(p["y"].cast("int"), p["mo"].cast("int"), p["d"].cast("int"),
                                     hour, p["mi"].cast("int"), secs)
    return F.when(text.rlike(pattern), value)


def parse_wall_clock(text: Column | str, layouts: Sequence) -> Column:
    """First layout that matches ``text`` exactly and names a real time.

    Gives a ``TIMESTAMP_NTZ`` or NULL; never raises.
    """
    t = _col(text)
    return F.coalesce(*[_wall_clock_one(t, lay) for lay in layouts])


def parse_date(text: Column | str, layouts: Sequence) -> Column:
    """First date layout that matches ``text`` exactly and names a real day."""
    t = _col(text)
    outs = []
    for layout in layouts:
        pattern, _ = layout
        p = _parts(t, layout)
        ts = F.try_make_timestamp_ntz(p["y"].cast("int"), p["mo"].cast("int"), p["d"].cast("int"),
                                      F.lit(0), F.lit(0), F.lit(0))
        outs.append(F.when(t.rlike(pattern), F.to_date(ts)))
    return F.coalesce(*outs)


DURATION_PATTERN = r"^(\d{1,2}):([0-5]\d):([0-5]\d)$"


def duration_seconds(text: Column | str) -> Column:
    """'H:MM:SS' or 'HH:MM:SS' to whole seconds; other text gives NULL."""
    t = _col(text)
    h = F.substring_index(t, ":", 1).cast("bigint")
    m = F.substring_index(F.substring_index(t, ":", 2), ":", -1).cast("bigint")
    s = F.substring(F.substring_index(t, ":", -1), 1, 2).cast("bigint")
    return F.when(t.rlike(DURATION_PATTERN), h * 3600 + m * 60 + s)


#: Serial number of 9999-12-31.
LAST_SERIAL_DAY = 2958465


def spreadsheet_serial_to_wall_clock(serial: Column | str) -> Column:
    """A spreadsheet serial day number (days since 1899-12-30) as a wall clock,
    rounded to the second. Text that isn't a number, or names a day outside
    the years 1900 to 9999, gives NULL."""
    days = _col(serial).try_cast("decimal(30,12)")
    secs = F.round(days.try_cast("decimal(20,12)") * F.lit(86400), 0).try_cast("decimal(18,6)")
    return F.when((days >= 1) & (days < LAST_SERIAL_DAY),
                  F.expr("TIMESTAMP_NTZ'1899-12-30 00:00:00'") + F.make_dt_interval(secs=secs))


def month_text(d: Column | str) -> Column:
    """'YYYY-MM' of a date."""
    return F.date_format(_col(d), "yyyy-MM")


def time_of_day_text(wall: Column | str) -> Column:
    """'HH:mm:ss' of a wall clock."""
    return F.date_format(_col(wall), "HH:mm:ss")
