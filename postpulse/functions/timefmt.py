"""Time expressions. The session zone must be UTC (see ``session.use_utc``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minute starts are stored as text in this format.
MINUTE_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"

# ISO-8601 event time accepted from the wire: date, 'T', time, optional fraction
# and a zone that is either Z or an offset +HH:mm / -HH:mm.
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"


def minute(ts: Column) -> Column:
    """Start of the UTC minute holding ``ts``; null stays null."""
    return F.date_trunc("minute", ts)


def minute_text(ts: Column) -> Column:
    """Minute start as ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.date_format(F.date_trunc("minute", ts), MINUTE_TEXT_FORMAT)


def parse_minute_text(text: Column) -> Column:
    """Read stored minute text back as a timestamp; text not in the format gives null."""
    ok = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z")
    return F.when(ok, F.try_to_timestamp(text, F.lit(MINUTE_TEXT_FORMAT)))


def parse_iso_time(text: Column) -> Column:
    """Strict ISO-8601 with zone to a UTC timestamp; anything else gives null."""
    return F.when(text.rlike(ISO_TIME_PATTERN), text.try_cast("timestamp"))


def iso_text(ts: Column) -> Column:
    """UTC ISO-8601 text with microseconds, as written on the wire."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
