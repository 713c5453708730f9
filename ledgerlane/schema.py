"""Column layouts of the raw feed and the fact table.

The feed is the order-line export of the sales system: 21 fields bound by
header name. The fact table keeps one typed row per ``row_id`` plus the time
the row was last written.
"""

from __future__ import annotations

from pyspark.sql import types as T

# CSV header text of each field, and the column it becomes, in file order.
HEADER_TO_COLUMN = {
    "Row ID": "row_id",
    "Order ID": "order_id",
    "Order Date": "order_date",
    "Ship Date": "ship_date",
    "Ship Mode": "ship_mode",
    "Customer ID": "customer_id",
    "Customer Name": "customer_name",
    "Segment": "segment",
    "Country": "country",
    "City": "city",
    "State": "state",
    "Postal Code": "postal_code",
    "Region": "region",
    "Product ID": "product_id",
    "Category": "category",
    "Sub-Category": "sub_category",
    "Product Name": "product_name",
    "Sales": "sales",
    "Quantity": "quantity",
    "Discount": "discount",
    "Profit": "profit",
}

DATA_COLUMNS = list(HEADER_TO_COLUMN.values())

# Raw feed types: integers and money typed, everything else the file's text.
FEED_TYPES = {c: T.StringType() for c in DATA_COLUMNS}
FEED_TYPES.update(
    row_id=T.LongType(),
    sales=T.DoubleType(),
    quantity=T.IntegerType(),
    profit=T.DoubleType(),
)

# Where a feed line came from: object key and physical line number.
LINE_COLUMNS = ["file_name", "line_no"]
FEED_COLUMNS = DATA_COLUMNS + LINE_COLUMNS

FEED_SCHEMA = T.StructType(
    [T.StructField(c, FEED_TYPES[c]) for c in DATA_COLUMNS]
    + [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
)

MONEY = T.DecimalType(12, 4)
RATE = T.DecimalType(4, 2)

FACT_TYPES = {c: T.StringType() for c in DATA_COLUMNS}
FACT_TYPES.update(
    row_id=T.LongType(),
    order_date=T.DateType(),
    ship_date=T.DateType(),
    sales=MONEY,
    quantity=T.IntegerType(),
    discount=RATE,
    profit=MONEY,
)

FACT_DATA_SCHEMA = T.StructType([T.StructField(c, FACT_TYPES[c]) for c in DATA_COLUMNS])
FACT_COLUMNS = DATA_COLUMNS + ["loaded_at"]
FACT_SCHEMA = T.StructType(
    list(FACT_DATA_SCHEMA.fields) + [T.StructField("loaded_at", T.TimestampNTZType())]
)

KEY = "row_id"
# The 20 columns an upsert overwrites on a matched key.
VALUE_COLUMNS = [c for c in DATA_COLUMNS if c != KEY]

# Columns that may hold NULL in the fact table; every other data column may not.
NULLABLE = ("postal_code", "discount")
NOT_NULL = [c for c in DATA_COLUMNS if c not in NULLABLE]

# Declared maximum text length, in characters, per column.
MAX_LENGTH = {
    "order_id": 20,
    "ship_mode": 20,
    "customer_id": 10,
    "customer_name": 100,
    "segment": 20,
    "country": 50,
    "city": 100,
    "state": 50,
    "postal_code": 10,
    "region": 10,
    "product_id": 20,
    "category": 20,
    "sub_category": 20,
    "product_name": 255,
}

# Exclusive upper bound on the absolute value of each numeric column:
# decimal(12,4) holds less than 10^8, decimal(4,2) less than 100.
ABS_LIMIT = {"sales": 10**8, "profit": 10**8, "discount": 100}
