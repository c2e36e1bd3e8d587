"""Default airports, cities and dates for the standard studies."""

BUSIEST_AIRPORT = "QVAL"
REMOTE_AIRPORT = "XDOR"
ISLAND_AIRPORT = "JISL"

BUSIEST_CITY = "Quellmarra, QV"
REMOTE_CITY = "Xandovere, XD"

BUSIEST_DAY = "2024-03-15"
MONTH_START = "2024-03-01"
MONTH_END = "2024-03-31"
QUARTER_START = "2024-01-01"
QUARTER_END = "2024-03-31"
TRAINING_CUTOFF = "2024-05-01"

# Dates covered by the incoming flight files.
BUSIEST_NEW_DAY = "2024-07-05"
NEW_WEEK_START = "2024-07-03"
NEW_WEEK_END = "2024-07-09"
