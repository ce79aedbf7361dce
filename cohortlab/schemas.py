"""Declared schemas of the raw feeds and of the normalized order table.

Readers use these instead of schema inference: inference costs a full scan of
compressed text and turns ids such as ``007`` into numbers.
"""

from pyspark.sql import types as T

BASKET_LINE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("addition", T.DoubleType()),
        T.StructField("total_value", T.DoubleType()),
        T.StructField("external_id", T.StringType()),
        T.StructField("customer_note", T.StringType()),
    ]
)

RAW_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_created_at", T.StringType()),
        T.StructField("order_total_amount", T.DoubleType()),
        T.StructField("origin_platform", T.StringType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("merchant_timezone", T.StringType()),
        T.StructField("delivery_address_district", T.StringType()),
        T.StructField("delivery_address_city", T.StringType()),
        T.StructField("delivery_address_state", T.StringType()),
        T.StructField("delivery_address_zip_code", T.StringType()),
        T.StructField("delivery_address_latitude", T.DoubleType()),
        T.StructField("delivery_address_longitude", T.DoubleType()),
        T.StructField("delivery_address_external_id", T.StringType()),
        T.StructField("order_scheduled", T.BooleanType()),
        T.StructField("order_scheduled_date", T.StringType()),
        T.StructField("items", T.ArrayType(BASKET_LINE)),
        T.StructField("received_at", T.TimestampType()),
    ]
)

ASSIGNMENTS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("is_target", T.StringType()),
    ]
)

CONSUMERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("customer_phone_area", T.StringType()),
        T.StructField("customer_phone_number", T.StringType()),
    ]
)

RESTAURANTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("enabled", T.BooleanType()),
        T.StructField("price_range", T.IntegerType()),
        T.StructField("average_ticket", T.DoubleType()),
        T.StructField("takeout_time", T.IntegerType()),
        T.StructField("delivery_time", T.IntegerType()),
        T.StructField("minimum_order_value", T.DoubleType()),
        T.StructField("merchant_zip_code", T.StringType()),
        T.StructField("merchant_city", T.StringType()),
        T.StructField("merchant_state", T.StringType()),
        T.StructField("merchant_country", T.StringType()),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("ordered_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

ORDER_COLUMNS = [f.name for f in ORDERS.fields]
EXPERIMENT_ORDER_COLUMNS = ORDER_COLUMNS + ["arm"]
