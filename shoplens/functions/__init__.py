"""Column expressions shared by the operators."""

from shoplens.functions.rates import distinct_with_null, pct
from shoplens.functions.time import (epoch_to_local, fixed_offset, instant_to_local, iso_weekday, local_calendar,
                                     local_date, local_hour)

__all__ = ["pct", "distinct_with_null", "epoch_to_local", "fixed_offset", "instant_to_local", "iso_weekday",
           "local_calendar", "local_date", "local_hour"]
