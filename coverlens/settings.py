"""Business constants used as job defaults."""

from datetime import date
from types import MappingProxyType

# Export date. Jobs take it as a parameter and never read the system clock.
AS_OF = date(2023, 9, 23)

# Contracts and ledger lines before this date are excluded from the churn marts.
HISTORY_START_DATE = date(2017, 1, 1)

# Health insurance product groups, and the main product covered by the sales extract.
HEALTH_GROUPS = ("100", "102")
FOCUS_MAIN_PRODUCT = "G007"

# Termination reasons that define the narrower churn target, ``ds_terminated``.
DS_REASONS = ("10014", "10015", "10016")

# Maps "zone model/zone code" to a unified zone, keeping series continuous across zone models.
UNIFIED_ZONES = MappingProxyType(
    {"M1/1": "noCAN", "M1/2": "CAN", "M2/1": "DE", "M2/2": "noCAN", "M2/3": "CAN"}
)

# Sentinel values for an unknown country, a missing termination reason and an open-ended contract.
UNKNOWN_COUNTRY = "XX"
NO_REASON = "None"
OPEN_END_DATE = date(2099, 12, 21)

# Premium series end before the first incomplete year; the last complete year is the holdout set.
SERIES_CUT_OFF = date(2023, 1, 1)
SPLIT_YEAR = 2022

# Quartile labels in ascending order.
SIZE_CLASSES = ("XS", "S", "M", "L")

SEED = 42
TEST_SHARE = 0.2
