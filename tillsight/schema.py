"""Schemas of the raw till feed, the clean sales table and the loaded table."""

from pyspark.sql import types as T

# The eleven columns the tills export, in export order.
EXPORT_COLUMNS = [
    "invoice_id",
    "Branch",
    "City",
    "category",
    "unit_price",
    "quantity",
    "date",
    "time",
    "payment_method",
    "rating",
    "profit_margin",
]

# Columns stamped on arrival by the landing process.
ARRIVAL_COLUMNS = ["source_file", "received_at"]

# Export columns holding doubles, where NaN counts as missing.
DOUBLE_EXPORT_COLUMNS = ["quantity", "rating", "profit_margin"]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("invoice_id", T.LongType()),
        T.StructField("Branch", T.StringType()),
        T.StructField("City", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit_price", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("date", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("profit_margin", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

EXPORT_SCHEMA = T.StructType([f for f in RAW_SCHEMA.fields if f.name in EXPORT_COLUMNS])

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("invoice_id", T.LongType()),
        T.StructField("branch", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("date", T.DateType()),
        T.StructField("time", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("profit_margin", T.DoubleType()),
        T.StructField("total", T.DoubleType()),
    ]
)

CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

LOADED_SCHEMA = T.StructType(
    CLEAN_SCHEMA.fields + [T.StructField("loaded_at", T.TimestampType())]
)

ELASTICITY_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("elasticity", T.DoubleType()),
    ]
)
