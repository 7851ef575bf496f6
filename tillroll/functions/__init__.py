"""Column expressions shared by the operators (all JVM-side built-ins)."""

from tillroll.functions.calendar import (
    CALENDAR_COLUMNS,
    calendar_columns,
    day_name,
    day_of_week,
    iso_week,
    month_label,
    shift,
    week_label,
)
from tillroll.functions.money import (
    MONEY,
    line_units,
    money_sum,
    round2,
    round_half_away,
)
from tillroll.functions.seasons import season

__all__ = [
    "CALENDAR_COLUMNS",
    "MONEY",
    "calendar_columns",
    "day_name",
    "day_of_week",
    "iso_week",
    "line_units",
    "money_sum",
    "month_label",
    "round2",
    "round_half_away",
    "season",
    "shift",
    "week_label",
]
