"""Declared schemas of the raw exports and the text lengths the warehouse accepts.

Column order matters: CSV exports bind fields by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

BANK_FEED = T.StructType([
    T.StructField("bank_date", T.DateType()),
    T.StructField("bank_transaction", T.StringType()),
    T.StructField("bank_transaction_name", T.StringType()),
    T.StructField("bank_memo", T.StringType()),
    T.StructField("bank_amount", MONEY),
    T.StructField("exported_at", T.TimestampNTZType()),
])

ORDER_DETAILS = T.StructType([
    T.StructField("order_num", T.LongType()),
    T.StructField("cust_num", T.LongType()),
    T.StructField("cust_birth_date", T.DateType()),
    T.StructField("cust_first_name", T.StringType()),
    T.StructField("order_taxes", MONEY),
    T.StructField("order_subtotal", MONEY),
    T.StructField("cust_last_name", T.StringType()),
    T.StructField("cust_email", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("cust_city", T.StringType()),
    T.StructField("cust_state", T.StringType()),
    T.StructField("cust_zip", T.IntegerType()),
    T.StructField("cust_status", T.StringType()),
    T.StructField("order_total", MONEY),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("prod_sales_price", MONEY),
    T.StructField("prod_item_discount", MONEY),
    T.StructField("prod_retail_price", MONEY),
    T.StructField("prod_SKU", T.StringType()),
    T.StructField("exported_at", T.TimestampNTZType()),
])

_CAMPAIGN_COUNTS_1 = ["total_recipients", "successful_deliveries", "soft_bounces",
                      "hard_bounces", "total_bounces", "times_forwarded",
                      "forwarded_opens", "unique_opens"]
_CAMPAIGN_COUNTS_2 = ["total_clicks", "email_unsubscribes", "abuse_complaints",
                      "times_liked_on_facebook"]

EMAIL_CAMPAIGNS = T.StructType(
    [T.StructField("unique_id", T.StringType()),
     T.StructField("email_title", T.StringType()),
     T.StructField("email_subject", T.StringType()),
     T.StructField("email_audience", T.StringType()),
     T.StructField("send_date", T.TimestampNTZType()),
     T.StructField("send_weekday", T.StringType())]
    + [T.StructField(c, T.IntegerType()) for c in _CAMPAIGN_COUNTS_1]
    + [T.StructField("open_rate", T.DoubleType()),
       T.StructField("total_opens", T.IntegerType()),
       T.StructField("unique_clicks", T.IntegerType()),
       T.StructField("click_rate", T.DoubleType())]
    + [T.StructField(c, T.IntegerType()) for c in _CAMPAIGN_COUNTS_2]
)

FACEBOOK_DAILY = T.StructType([
    T.StructField("facebook_date", T.DateType()),
    T.StructField("facebook_follows", T.IntegerType()),
    T.StructField("facebook_interactions", T.IntegerType()),
    T.StructField("facebook_link_clicks", T.IntegerType()),
    T.StructField("facebook_reach", T.IntegerType()),
    T.StructField("facebook_visits", T.IntegerType()),
])

# Instagram's report puts interactions before follows, unlike Facebook's.
INSTAGRAM_DAILY = T.StructType([
    T.StructField("instagram_date", T.DateType()),
    T.StructField("instagram_interaction", T.IntegerType()),
    T.StructField("instagram_follows", T.IntegerType()),
    T.StructField("instagram_link_clicks", T.IntegerType()),
    T.StructField("instagram_reach", T.IntegerType()),
    T.StructField("instagram_visits", T.IntegerType()),
])

EVENT_CALENDAR = T.StructType([
    T.StructField("event_start_date", T.StringType()),
    T.StructField("event_end_date", T.StringType()),
    T.StructField("special_event_name", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "bank_feed": BANK_FEED,
    "order_details": ORDER_DETAILS,
    "email_campaigns": EMAIL_CAMPAIGNS,
    "facebook_daily": FACEBOOK_DAILY,
    "instagram_daily": INSTAGRAM_DAILY,
    "event_calendar": EVENT_CALENDAR,
}

# Longest text, in characters, that each warehouse column accepts.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "bank_feed": {
        "bank_transaction": 15,
        "bank_transaction_name": 150,
        "bank_memo": 150,
    },
    "order_details": {
        "cust_first_name": 50,
        "cust_last_name": 50,
        "cust_email": 50,
        "cust_city": 50,
        "cust_state": 5,
        "cust_status": 50,
        "prod_SKU": 50,
    },
    "email_campaigns": {
        "unique_id": 50,
        "email_title": 255,
        "email_subject": 255,
        "email_audience": 255,
        "send_weekday": 25,
    },
    "facebook_daily": {},
    "instagram_daily": {},
}

# The five exports that make up the bronze layer, in load order.
BRONZE_SOURCES = ["order_details", "bank_feed", "email_campaigns",
                  "facebook_daily", "instagram_daily"]
