"""Column helpers shared by the marts: exact rounding, zone-free periods, row ordering and exact quintiles."""

from vitrine.functions.exact import micros_between, ratio_pct, round_ratio, to_micros_days
from vitrine.functions.ordering import nulls_last_key, smallest_row_per_key
from vitrine.functions.periods import add_months_ntz, day_of, hour_start, month_start, months_between, week_start
from vitrine.functions.ranking import global_rank, ntile_from_rank

__all__ = [
    "add_months_ntz",
    "day_of",
    "global_rank",
    "hour_start",
    "micros_between",
    "month_start",
    "months_between",
    "ntile_from_rank",
    "nulls_last_key",
    "ratio_pct",
    "round_ratio",
    "smallest_row_per_key",
    "to_micros_days",
    "week_start",
]
