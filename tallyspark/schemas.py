"""Declared schemas of the delivered and produced data sets."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

# Bronze sales as delivered in CSV files: four text columns.
BRONZE_SALES = T.StructType([T.StructField(n, S) for n in ("CustomerId", "PurchaseDate", "Product", "Price")])

# Bronze customers as delivered in CSV files: six text columns.
BRONZE_CUSTOMERS = T.StructType(
    [T.StructField(n, S) for n in ("Id", "FirstName", "LastName", "Email", "RegistrationDate", "State")]
)

# Bronze user profiles as delivered in JSON Lines files: five text columns.
BRONZE_PROFILES = T.StructType(
    [T.StructField(n, S) for n in ("email", "full_name", "state", "birth_date", "phone_number")]
)

SILVER_SALES = T.StructType([
    T.StructField("client_id", S),
    T.StructField("purchase_date", T.TimestampType()),
    T.StructField("product_name", S),
    T.StructField("price", T.DoubleType()),
])

# Silver sales as stored: the four columns plus the purchase-day partition.
SILVER_SALES_BY_DAY = T.StructType(SILVER_SALES.fields + [T.StructField("purchase_day", T.DateType())])

SILVER_CUSTOMERS = T.StructType([
    T.StructField("client_id", S),
    T.StructField("first_name", S),
    T.StructField("last_name", S),
    T.StructField("email", S),
    T.StructField("registration_date", T.TimestampType()),
    T.StructField("state", S),
])

SILVER_PROFILES = T.StructType([
    T.StructField("email", S),
    T.StructField("first_name", S),
    T.StructField("last_name", S),
    T.StructField("state", S),
    T.StructField("birth_date", T.DateType()),
    T.StructField("phone_number", S),
])

GOLD_PROFILES = T.StructType(
    SILVER_CUSTOMERS.fields
    + [
        T.StructField("profile_email", S),
        T.StructField("birth_date", T.DateType()),
        T.StructField("phone_number", S),
    ]
)

# One sale record as the sales API serves it, after JSON parsing.
API_SALE = T.StructType([
    T.StructField("client", S),
    T.StructField("purchase_date", S),
    T.StructField("product", S),
    T.StructField("price", T.DoubleType()),
])

# The staged Avro record: four required fields.
AVRO_SALE_SCHEMA = """{
  "type": "record",
  "name": "sales",
  "fields": [
    {"name": "client", "type": "string"},
    {"name": "purchase_date", "type": "string"},
    {"name": "product", "type": "string"},
    {"name": "price", "type": "int"}
  ]
}"""

# One HTTP response of the sales API, as the response log stores it.
API_RESPONSE = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("feed", S),
    T.StructField("request_date", S),
    T.StructField("page", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", S),
    T.StructField("fetched_at", T.TimestampType()),
])
