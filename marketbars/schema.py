"""Column names and constants shared by all jobs."""

PRICES = ("open_price", "high_price", "low_price", "close_price", "adj_close")
NUMERIC_COLUMNS = (*PRICES, "volume")
NUMERIC_COLUMNS_DDL = ", ".join(f"{name} double" for name in NUMERIC_COLUMNS)

# Maps each feature to the column it averages. Despite its name, adj_close_rolling_med is also a mean.
FEATURE_SOURCES = {"vol_moving_avg": "volume", "adj_close_rolling_med": "adj_close"}
FEATURES = tuple(FEATURE_SOURCES)
LABEL = "volume"
WINDOW_BARS = 30
SEED = 42

# Sort key for a symbol's bars. Share classes merge into one symbol, so the date needs tie-breakers.
SERIES_ORDER = ("trade_date", "source_file", "bar_id")

RAW_COLUMNS = ("symbol", "security_name", "trade_date", *NUMERIC_COLUMNS)
FEATURE_COLUMNS = (*RAW_COLUMNS, *FEATURES)

# CSV headers of the symbol lists and price files, also used by the published tables.
LISTING_HEADERS = {"symbol": "Symbol", "security_name": "Security Name"}
PRICE_HEADERS = {
    "trade_date": "Date",
    "open_price": "Open",
    "high_price": "High",
    "low_price": "Low",
    "close_price": "Close",
    "adj_close": "Adj Close",
    "volume": "Volume",
}
PUBLISHED_HEADERS = LISTING_HEADERS | PRICE_HEADERS

# Placeholder for a missing security name in the feature table.
UNKNOWN_NAME = "nan"
