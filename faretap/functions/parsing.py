"""Column expressions that parse and classify raw tap values.

All of them are native Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tap and back-office times: yyyy-MM-dd HH:mm:ss with an optional dot and one
# to six fraction digits, nothing before or after.
TAP_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

# Assignment service days: month/day/year, month and day with or without a
# leading zero, four-digit year.
SERVICE_DAY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
SERVICE_DAY_FORMAT = "M/d/yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_tap_time(c: Column | str) -> Column:
    """Wall-clock timestamp without zone, or null for any text of another form.

    The pattern guard rejects text that a plain cast would still accept
    (surrounding spaces, seven fraction digits, a trailing newline); the cast
    then rejects impossible dates and times such as 2026-02-29 or 24:00:00.
    """
    c = _col(c)
    return F.when(c.rlike(TAP_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def tap_date(c: Column | str) -> Column:
    """Calendar day of a tap time text, null when the text does not parse."""
    return F.to_date(parse_tap_time(c))


def parse_service_day(c: Column | str) -> Column:
    """Date of an M/d/yyyy assignment day; any other non-null text fails the job.

    A wrong service day would silently drop every tap of that bus and day from
    the route report, so an unparseable value stops the job instead.
    """
    c = _col(c)
    parsed = F.when(c.rlike(SERVICE_DAY_PATTERN), F.try_to_date(c, SERVICE_DAY_FORMAT))
    return (
        F.when(c.isNull(), F.lit(None).cast("date"))
        .when(
            parsed.isNull(),
            F.raise_error(F.concat(F.lit("unparseable assignment date: "), c)),
        )
        .otherwise(parsed)
    )


def is_customer(status: Column | str) -> Column:
    """True exactly when the status upper-cases to S; null and ' S' are false."""
    return F.coalesce(F.upper(_col(status)) == F.lit("S"), F.lit(False))
