"""Age arithmetic on birth dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The snapshot date of the friend-list and profile tables; the default
#: as-of date for every age computed by this package.
DEFAULT_AS_OF = dt.date(2026, 3, 1)


def as_of_column(as_of: dt.date | str | None) -> Column:
    """A date literal for ``as_of`` (default: the snapshot date)."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def completed_years(birth: Column, as_of: dt.date | str | None = None) -> Column:
    """Completed years between ``birth`` and ``as_of``.

    The year difference, minus one when the birth (month, day) comes later in
    the year than the as-of (month, day). A birthday on the as-of day
    counts, and 29 February turns over on 1 March in other years. NULL
    stays NULL. This is deliberately not ``months_between / 12``, which
    counts 2000-02-29 to 2021-02-28 as a full 21 years.
    """
    ref = as_of_column(as_of)
    birth_md = F.month(birth) * 100 + F.dayofmonth(birth)
    ref_md = F.month(ref) * 100 + F.dayofmonth(ref)
    return (F.year(ref) - F.year(birth) - (birth_md > ref_md).cast("int")).cast("int")
