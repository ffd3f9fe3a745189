"""Column names, types and formats shared across jobs."""

FORMATS = ("csv", "parquet")

# A snapshot's timestamp format must include these directives, or keys from different days would collide.
DAY_DIRECTIVES = ("%Y", "%m", "%d")

# The natural key of a bar, which can arrive multiple times as a duplicate or a correction.
BAR_KEYS = ("security_id", "trade_date", "trade_time")
DAY_KEYS = ("isin", "trade_date")
PRICE_COLUMNS = ("start_price", "max_price", "min_price", "end_price")

# Maps the eight bar columns to their header names in the source files.
BAR_HEADERS = {
    "isin": "ISIN",
    "trade_date": "Date",
    "trade_time": "Time",
    "start_price": "StartPrice",
    "max_price": "MaxPrice",
    "min_price": "MinPrice",
    "end_price": "EndPrice",
    "traded_volume": "TradedVolume",
}
DESCRIBED_BAR_HEADERS = {"security_desc": "SecurityDesc", **BAR_HEADERS}
BAR_COLUMNS = tuple(BAR_HEADERS)
BAR_TYPES = {
    "isin": "string",
    "trade_date": "date",
    "trade_time": "string",
    **dict.fromkeys(PRICE_COLUMNS, "double"),
    "traded_volume": "bigint",
}
BAR_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in BAR_TYPES.items())

SUMMARY_PRICES = ("opening_price", "closing_price", "minimum_price", "maximum_price")
SUMMARY_SCHEMA = "opening_price double, closing_price double, minimum_price double, maximum_price double, traded_volume bigint"
DAILY_SCHEMA = f"isin string, trade_date date, {SUMMARY_SCHEMA}, bars bigint"

REPORT_COLUMNS = (*DAY_KEYS, *SUMMARY_PRICES, "traded_volume", "change_prev_close_pct")
REPORT_SCHEMA = (
    f"isin string, trade_date date, {SUMMARY_SCHEMA}, change_prev_close_pct double"
)
