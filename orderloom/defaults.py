"""Default dates and times for the predefined queries.

Jobs never read the wall clock, so reruns are deterministic. The predefined queries default
to the values below; the CLI passes the current time.
"""

from datetime import date, datetime

HISTORY_START = date(2025, 3, 1)
AS_OF = date(2025, 6, 25)
LOAD_TIME = datetime(2025, 6, 25, 23, 0, 0)
