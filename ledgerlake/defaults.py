"""Default run time for queries."""

from datetime import datetime, timezone

# End of the exported history. A fixed value keeps results reproducible; scheduled jobs pass their own.
RUN_TIME = datetime(2022, 5, 1, tzinfo=timezone.utc)
