"""Constants shared by every job: key columns, the numeric field list and patterns."""

# Payload field names that are always stored as double, matched case-sensitively.
# Grouped as price bars, adjusted bars, financials, margin and short selling,
# investor flows and options.
NUMERIC_FIELDS = (
    "O", "H", "L", "C", "Vo", "Va",
    "AdjO", "AdjH", "AdjL", "AdjC", "AdjVo", "AdjFactor",
    "NetSales", "OperatingProfit", "OrdinaryProfit", "NetIncome", "EarningsPerShare",
    "ShortVolume", "LongVolume", "ShortOut", "LongOut", "ShrtOutRatio", "ShortRatio",
    "Position", "Ratio",
    "ForeignBuying", "ForeignSelling", "IndividualBuying", "IndividualSelling",
    "StrikePrice", "ImpliedVolatility", "OpenInterest",
)

# A decimal number written as text: optional sign, digits with an optional
# point (or a leading point), optional exponent. Anything else is junk.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# Text values that a normalized string column stores as ''.
BLANK_TOKENS = ("None",)

# Market days are calendar days at this fixed offset from UTC (no daylight saving).
MARKET_UTC_OFFSET_HOURS = 9

# A slice is the unit of fetch, write and repair; a fetch is one run's request of a slice.
SLICE_KEY = ("dataset", "slice_date")
FETCH_KEY = ("run_id", "dataset", "slice_date")

# Datasets whose records are daily bars carrying their own Date field.
BAR_DATASETS = ("daily_quotes", "indices_topix", "indices_daily", "options_225")

# The dataset loaded as one slice per month, dated the 1st.
CALENDAR_DATASET = "market_calendar"
# The dataset requested without a date in daily and backfill runs.
SNAPSHOT_DATASET = "equities_master"

# Upstream request limit per minute.
RATE_LIMIT_PER_MINUTE = 120

# Fixed pause of a month backfill after its calendar step, in seconds.
CALENDAR_STEP_PAUSE_S = 1.0
