"""Typing rules for the text feed.

The feed carries every value as text. These expressions apply the same
rules a bulk CSV load into typed columns would, but give NULL instead of
failing, so that bad rows can be counted and quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tandemhouse.functions.text import strip_outer

# English month names accepted in the site's login dates ("March 4, 2024").
MONTH_NAMES = (
    "January February March April May June July August September October "
    "November December"
).split()

_MONTH_DAY_YEAR = r"(?i)^(" + "|".join(MONTH_NAMES) + r") [0-9]{1,2}, [0-9]{4}$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_user_id(c: Column | str) -> Column:
    """Member id: ASCII digits after removing outer whitespace, within
    BIGINT range; anything else is NULL (``' 1234'`` is 1234, ``'1234#top'``
    is NULL)."""
    s = strip_outer(c)
    return F.when(s.rlike(r"^[0-9]+$"), s.try_cast("bigint"))


def parse_last_login(c: Column | str) -> Column:
    """Login date shown on the site, e.g. ``March 4, 2024`` (any letter case,
    one- or two-digit day), or an ISO ``yyyy-mm-dd`` date. Invalid calendar
    dates and other text give NULL."""
    s = strip_outer(c)
    return (
        F.when(s.rlike(_MONTH_DAY_YEAR), F.try_to_date(s, "MMMM d, yyyy"))
        .when(s.rlike(_ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))
    )
