"""Season labels for a month number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month numbers of each season in the calendar, demand and form schemes.
SCHEMES = {
    "calendar": [("Winter", [12, 1, 2]), ("Spring", [3, 4, 5]), ("Summer", [6, 7, 8]), ("Autumn", [9, 10, 11])],
    "demand": [("Peak", [11, 12]), ("Slow", [6, 7])],
    "form": [("Peak", [11, 12]), ("Summer", [6, 7, 8])],
}
# Label for months that no listed season covers.
DEFAULT_LABEL = {"calendar": None, "demand": "Normal", "form": "Normal"}


def season(month: str | Column, scheme: str = "calendar") -> Column:
    m = F.col(month) if isinstance(month, str) else month
    expr = None
    for label, months in SCHEMES[scheme]:
        expr = (F.when if expr is None else expr.when)(m.isin(months), F.lit(label))
    return expr.otherwise(F.lit(DEFAULT_LABEL[scheme]))
