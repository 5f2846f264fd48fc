"""Column names, message key dialects and table schemas."""

from pyspark.sql import types as T

# Decoded transaction columns, in table order (the stored ledger layout).
TRANSACTION_COLUMNS = [
    "transaction_id",
    "product_id",
    "product_name",
    "product_category",
    "product_price",
    "product_quantity",
    "product_brand",
    "total_amount",
    "currency",
    "customer_id",
    "transaction_date",
    "payment_method",
]

# JSON keys of the camelCase message dialect, aligned with TRANSACTION_COLUMNS.
CAMEL_KEYS = [
    "transactionId",
    "productId",
    "productName",
    "productCategory",
    "productPrice",
    "productQuantity",
    "productBrand",
    "totalAmount",
    "currency",
    "customerId",
    "transactionDate",
    "paymentMethod",
]

# The snake_case dialect uses the column names themselves as keys.
SNAKE_KEYS = list(TRANSACTION_COLUMNS)

DIALECT_KEYS = {"camel": CAMEL_KEYS, "snake": SNAKE_KEYS}

STRING_COLUMNS = [
    "transaction_id",
    "product_id",
    "product_name",
    "product_category",
    "product_brand",
    "currency",
    "customer_id",
    "payment_method",
]
REQUIRED_NON_NULL = ["transaction_id", "product_category"]
MAX_STRING_LENGTH = 255

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("product_price", T.DoubleType()),
        T.StructField("product_quantity", T.IntegerType()),
        T.StructField("product_brand", T.StringType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("transaction_date", T.TimestampNTZType()),
        T.StructField("payment_method", T.StringType()),
    ]
)

DECODED_SCHEMA = T.StructType([T.StructField("seq", T.LongType())] + TRANSACTION_SCHEMA.fields)

# A raw message log: arrival order, broker key, message text, broker append time.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)

# Messages that broke the record contract, with the rule they broke.
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)
