"""Parsing time text into zone-free timestamps, and writing it back as padded text.

Exports spell times as ``YYYY-MM-DD HH:MM:SS`` but often drop leading zeros
(``2017-5-6 9:05:07``) or contain junk. A value parses only when its whole text
has the shape below and names a real calendar time; anything else becomes
``NULL``. Results are ``timestamp_ntz``, and both directions are plain casts
to and from it, so the session time zone never moves a value
(``date_format`` and ``to_timestamp`` can, around daylight-saving gaps).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four-digit year, then one- or two-digit month, day, hour, minute and second,
# with one space between date and time and nothing before or after, not even a
# final line break (which ``$`` would let pass).
TIME_SHAPE = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})\z"

# Another accepted layout: ISO 8601 with a ``T`` between date and time.
ISO_T_SHAPE = r"^(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})\z"


def parse_timestamp(text: Column, shape: str = TIME_SHAPE) -> Column:
    """Parse time text to ``timestamp_ntz``; a value that does not parse becomes ``NULL``.

    The whole text must match ``shape`` (by default the shape above; any
    regular expression for a layout Spark's timestamp cast reads, such as
    :data:`ISO_T_SHAPE`, can be given per column); Spark's cast to
    ``timestamp_ntz`` then checks the calendar (month, day of that month and
    year, hour, minute and second in range) and yields ``NULL`` otherwise. The
    shape check keeps out what the cast alone would accept, such as a bare
    year, a ``T`` separator, fractions of a second or a zone suffix. The cast
    to ``timestamp_ntz`` does not use the session time zone.
    """
    return F.when(text.rlike(shape), text.try_cast("timestamp_ntz"))


def format_timestamp(ts: Column) -> Column:
    """Write a timestamp as ``yyyy-MM-dd HH:mm:ss``; ``NULL`` stays ``NULL``.

    A ``timestamp_ntz`` cast to text is already zero-padded in this form, with
    no time-zone shift (unlike ``date_format``, which can move a value across
    a daylight-saving gap); fractions of a second, if any, are cut off.
    """
    return F.substring(ts.cast("timestamp_ntz").cast("string"), 1, 19)


def parses(text: Column, shape: str = TIME_SHAPE) -> Column:
    """True when ``text`` is present and parses; ``NULL`` text gives false."""
    return F.coalesce(parse_timestamp(text, shape).isNotNull(), F.lit(False))
