"""Study constants shared by all layers."""

from datetime import date

# The first tolled day. Pickups on this date count as "after".
POLICY_START = date(2025, 1, 5)

# The default study window: three monthly files on either side of the policy start.
STUDY_MONTHS = ("2024-10", "2024-11", "2024-12", "2025-01", "2025-02", "2025-03")

# Valid zone IDs are contiguous; the placeholder IDs mean "unknown" and "out of town".
MIN_ZONE_ID = 1
MAX_ZONE_ID = 263
PLACEHOLDER_ZONES = (264, 265)

# Cleaning enforces the zone ID range, so these bound the row count of any table with one row per zone or route.
ZONE_COUNT = MAX_ZONE_ID - MIN_ZONE_ID + 1
ROUTE_COUNT = ZONE_COUNT**2
