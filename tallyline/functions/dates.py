"""Reading the several spellings of a day as one calendar date.

Meters write the drop-off day as ``YYYY-MM-DD``, ``MM/DD/YYYY`` or
``YYYY-MM-DD HH:MM:SS``, sometimes padded with spaces.  Each form must have
two-digit month, day (and time fields) and a four-digit year and must name
a real calendar date; anything else gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted spellings, after surrounding spaces are removed.
_ISO_DAY = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
_US_DAY = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
_ISO_TIME = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2}) [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def normalized_day(text: Column | str) -> Column:
    """The calendar date named by ``text``, or null when it names none."""
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    iso = F.concat_ws(
        "-",
        F.regexp_extract(t, _ISO_DAY, 1),
        F.regexp_extract(t, _ISO_DAY, 2),
        F.regexp_extract(t, _ISO_DAY, 3),
    )
    us = F.concat_ws(
        "-",
        F.regexp_extract(t, _US_DAY, 3),
        F.regexp_extract(t, _US_DAY, 1),
        F.regexp_extract(t, _US_DAY, 2),
    )
    with_time = F.concat_ws(
        "-",
        F.regexp_extract(t, _ISO_TIME, 1),
        F.regexp_extract(t, _ISO_TIME, 2),
        F.regexp_extract(t, _ISO_TIME, 3),
    )
    ymd = (
        F.when(t.rlike(_ISO_DAY), iso)
        .when(t.rlike(_US_DAY), us)
        .when(t.rlike(_ISO_TIME), with_time)
    )
    # The parser is strict, so 2015-02-30 gives null rather than a rolled date.
    return F.try_to_date(ymd, "yyyy-MM-dd")
