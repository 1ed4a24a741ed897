"""Names of the silver columns that most jobs group by."""

ZONE = "pickup_zone_id"
DROPOFF_ZONE = "dropoff_zone_id"
DAY = "pickup_date"
HOUR = "pickup_hour"
MONTH = "pickup_year_month"
IS_POST_POLICY = "is_post_congestion_pricing"
FEE = "cbd_congestion_fee"

ROUTE_KEY = (ZONE, DROPOFF_ZONE)

# Meter records have no ID, so these columns form the natural key of a ride.
RIDE_KEY = ("vendor_id", "pickup_datetime", "dropoff_datetime", ZONE, DROPOFF_ZONE)
