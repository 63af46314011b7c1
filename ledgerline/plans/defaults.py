"""Default run settings of the scheduled jobs.

The jobs take these as arguments; the values below are what the standard
runs over a folder of tables use.
"""

import datetime as dt

# The first full load ran on this day; stubs and loaded rows carry it.
FULL_LOAD_DATE = dt.date(2025, 7, 11)

# The monthly load of July 2025 ran on this day.
MONTH_LOAD_YEAR = 2025
MONTH_LOAD_MONTH = 7
MONTH_LOAD_DATE = dt.date(2025, 8, 26)

# Reference day for ages of leads and dormant customers.
AS_OF = dt.date(2025, 12, 31)
DORMANT_AFTER_DAYS = 365

# Years shown in the year-over-year report, and its cutoff: months after
# June of the current report year are blanked.
REPORT_YEARS = (2019, 2020, 2021, 2024, 2025)
REPORT_AS_OF = dt.date(2025, 6, 30)

# Ranking size of the top and bottom client reports.
TOP_K = 5
