"""Calendar dates that do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(moment: Column | str) -> Column:
    """The UTC date of a timestamp."""
    c = F.col(moment) if isinstance(moment, str) else moment
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86_400)).cast("int"))
