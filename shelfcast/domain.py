"""Domain constants for the retail chain's codes, calendar and data delivery schedule."""

from datetime import date, datetime

# A series is one item in one store.
SERIES_KEYS = ("item_id", "store_id")
ID_COLUMNS = ("id", "item_id", "dept_id", "cat_id", "store_id", "state_id")

# Deduplication order: for each series and day, the cell that sorts last by these columns is kept.
LOAD_ORDER_COLUMNS = ("_loaded_at", "_source_file", "_source_row")

# Allowed values of the product categories, store states and calendar event types.
CATEGORIES = ("FOODS", "HOBBIES", "HOUSEHOLD")
STATES = ("CA", "TX", "WI")
EVENT_TYPES = ("Cultural", "National", "Religious", "Sporting")

# Day numbers are 1-based. Week numbers are 0-based, and weeks run Saturday to Friday.
FIRST_DATE = date(2011, 1, 29)
LAST_OBSERVED_DAY = 1941
LAST_OBSERVED_WEEK = (LAST_OBSERVED_DAY - 1) // 7

# A forecast covers one window. The holdout is the last observed window; the horizon follows it.
WINDOW_DAYS = 28
HORIZON_START = LAST_OBSERVED_DAY + 1
HOLDOUT_START = HORIZON_START - WINDOW_DAYS
LAST_CALENDAR_DAY = LAST_OBSERVED_DAY + WINDOW_DAYS

# Exactly 52 weeks, so a one-year lag falls on the same weekday.
YEAR_DAYS = 364

# All stores are closed on 25 December.
CHRISTMAS_DAYS = tuple(
    (date(FIRST_DATE.year + year_offset, 12, 25) - FIRST_DATE).days + 1
    for year_offset in range(LAST_CALENDAR_DAY // 365 + 1)
)

# The delivery for week k is due k weeks after this timestamp.
FIRST_DELIVERY_DUE = datetime(2021, 6, 12)
