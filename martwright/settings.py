"""Default dates. No job reads the wall clock, so every run is reproducible."""

from datetime import date

# The reporting date, used to calculate ages, recency and days of inactivity.
AS_OF = date(2024, 2, 1)

# A later reporting date, used to refresh the marts when no new data has arrived.
LATER_AS_OF = date(2024, 4, 1)

# The train/test cutoff: models are trained on data before this date and evaluated on what follows.
# Change reports assume that the consumer last read just before it.
CUTOFF_DATE = date(2023, 11, 1)
