"""Declared schemas of the five seller tables.

Every reader in the package passes one of these to Spark, so nothing is
inferred from the data and a drifted file fails loudly instead of silently
changing types.
"""

from pyspark.sql import types as T

SELLERS = T.StructType(
    [
        T.StructField("seller_id", T.StringType()),
        T.StructField("shop_name", T.StringType()),
        T.StructField("signup_month", T.DateType()),
        T.StructField("signup_ts", T.TimestampNTZType()),
        T.StructField("category", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("tier", T.StringType()),
        T.StructField("seller_quality", T.DoubleType()),
    ]
)

MONTHLY_METRICS = T.StructType(
    [
        T.StructField("seller_id", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("tenure_months", T.IntegerType()),
        T.StructField("orders", T.LongType()),
        T.StructField("gmv", T.DecimalType(18, 2)),
        T.StructField("returns", T.LongType()),
        T.StructField("ads_spend", T.DecimalType(18, 2)),
        T.StructField("active", T.BooleanType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

AB_TEST = T.StructType(
    [
        T.StructField("seller_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("tier", T.StringType()),
        T.StructField("group", T.StringType()),
        T.StructField("gmv_90d", T.DoubleType()),
        T.StructField("activated", T.BooleanType()),
    ]
)

SELLER_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("order_ts", T.TimestampNTZType()),
        T.StructField("order_value", T.DecimalType(18, 2)),
        T.StructField("units", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("buyer_country", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

AD_SPEND = T.StructType(
    [
        T.StructField("seller_id", T.StringType()),
        T.StructField("spend_date", T.DateType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("spend", T.DecimalType(18, 2)),
        T.StructField("currency", T.StringType()),
    ]
)

BY_NAME = {
    "sellers": SELLERS,
    "monthly_metrics": MONTHLY_METRICS,
    "ab_test": AB_TEST,
    "seller_orders": SELLER_ORDERS,
    "ad_spend": AD_SPEND,
}

# Seller-month panel produced from the order feed (no active / loaded_at).
PANEL_FROM_ORDERS = T.StructType(
    [
        T.StructField("seller_id", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("tenure_months", T.IntegerType()),
        T.StructField("orders", T.LongType()),
        T.StructField("gmv", T.DecimalType(18, 2)),
        T.StructField("returns", T.LongType()),
        T.StructField("ads_spend", T.DecimalType(18, 2)),
    ]
)
