"""Domain constants shared by every layer."""

from datetime import date, datetime, timedelta

# Accepted values for columns in the operational database.
PLAN_IDS = ("plan_free", "plan_basic", "plan_ultra")
PLAN_TYPES = ("Free", "Basic", "Ultra")
APP_RATINGS = (1, 2, 3, 4, 5)
MESSAGE_RATINGS = ("like", "dislike", "1_star", "5_star")
REVIEW_CATEGORIES = ("Speed", "Relevance", "Formatting", "Accuracy")

# Accepted values with special meaning in business logic.
FREE_PLAN = "plan_free"
NEUTRAL_APP_RATING = 3
NEGATIVE_RATINGS = ("dislike", "1_star")

# Expected price range, in dollars per 1,000 tokens.
MIN_PRICE = 0
MAX_PRICE = 1

# Unknown dimension members, substituted for missing keys so that joins do not drop rows.
UNKNOWN_USER = "unknown_user"
UNKNOWN_CONVERSATION = "unknown_conversation"
UNKNOWN_PLAN = "unknown_plan"
UNKNOWN_PLAN_TYPE = "unknown_plan_type"
UNKNOWN_MODEL = "unknown_model"
UNKNOWN_PROVIDER = "unknown_provider"

# Sentinel timestamps for unknown members. extracted_at is one second after valid_from so that
# they are not mistaken for rows whose business time fell back to the extraction time.
UNKNOWN_VALID_FROM = datetime(1900, 1, 1, 0, 0, 0)
UNKNOWN_EXTRACTED_AT = datetime(1900, 1, 1, 0, 0, 1)
UNKNOWN_VALID_TO = datetime(9999, 12, 31, 23, 59, 59)

# Sentinel valid_to for a price version that is still current.
OPEN_VERSION_END = datetime(2100, 12, 31, 23, 59, 59)

# First and last day of the calendar dimension.
CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2030, 12, 31)

# Lookback window for incremental loads, relative to the latest stored message.
LOOKBACK = timedelta(days=3)

# Lookback window for data quality checks on recent rows, relative to the run time.
RECENT_WINDOW = timedelta(days=1)

# Default run timestamp for jobs. It is fixed so that library calls are reproducible; the CLI
# passes the current time instead.
DEFAULT_AS_OF = datetime(2026, 3, 15, 19, 15)
