"""Default reference timestamp and periods for the predefined queries."""

from fleetpulse.functions.time import DAY, Period, floor_instant, instant

NOW = instant("2025-04-03 22:47:30")
TODAY = floor_instant(NOW, DAY)

LAST_DAY = Period.last(DAY, NOW)
LAST_7_DAYS = Period.last(7 * DAY, NOW)
LAST_30_DAYS = Period.last(30 * DAY, NOW)
