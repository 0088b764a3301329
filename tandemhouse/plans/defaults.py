"""Default parameters of the named jobs.

The seeded warehouse holds history through 2024-02-29, so the first day a
new feed loads is 2024-03-01; point-in-time questions default to the middle
and the end of the seeded month.
"""

FIRST_LOAD_DAY = "2024-03-01"
MID_HISTORY_DAY = "2024-02-15"
LAST_HISTORY_DAY = "2024-02-29"
FIRST_FEED_DATE = "2024-03-02"
FORECAST_DAY = "2024-03-23"
REPLAY_FROM_DAY = "2024-03-10"
# Calendar range reported by the load-coverage job.
COVERAGE_START = "2024-02-01"
COVERAGE_END = "2024-03-31"
