"""Business constants of the behaviour log."""

# Inclusive bounds of the log in Unix epoch seconds: 2017-11-01 00:00 in UTC+8 and
# 2018-01-01 00:00 UTC.
LOG_START = 1509465600
LOG_END = 1514764800

# Behaviour codes in funnel order: page view, add to cart, favourite, purchase.
PV, CART, FAV, BUY = "pv", "cart", "fav", "buy"
BEHAVIORS = (PV, CART, FAV, BUY)

# The shop's local time zone (UTC+8).
LOCAL_TZ = "Asia/Shanghai"

# Language of the weekday labels used in reports.
REPORT_LANG = "zh"

# Column order of the delivered CSV files, which carry no header.
EVENT_COLUMNS = ("user_id", "item_id", "category_id", "behavior_type", "timestamp")

# Text of a header line when one appears in a delivered file.
CSV_HEADER = "user_id,item_id,category_id,behavior_type,timestamp"
