"""Declared schemas of the marketplace tables.

Every table is read with an explicit schema, never an inferred one. Money is
DECIMAL(18,2) in rupees; timestamps are wall-clock values of one business zone and
are therefore TIMESTAMP_NTZ.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS = {
    "users": _schema(
        ("id", T.LongType()), ("name", T.StringType()), ("phone_number", T.StringType()),
        ("created_on", TS), ("row_status", T.IntegerType()),
    ),
    "user_roles": _schema(
        ("user_id", T.LongType()), ("role_id", T.IntegerType()), ("row_status", T.IntegerType()),
    ),
    "deleted_accounts": _schema(("user_id", T.LongType()), ("deleted_on", TS)),
    "car_bookings": _schema(
        ("id", T.LongType()), ("user_id", T.LongType()), ("price", MONEY), ("status", T.StringType()),
        ("delivery_type", T.LongType()), ("start_date_time", TS), ("end_date_time", TS),
        ("created_on", TS),
    ),
    "payment": _schema(
        ("id", T.LongType()), ("booking_id", T.LongType()), ("vendor_id", T.LongType()),
        ("amount", MONEY), ("status", T.StringType()), ("gateway_order_id", T.StringType()),
        ("gateway_payment_id", T.StringType()), ("created_on", TS), ("row_status", T.IntegerType()),
    ),
    "payment_tracker": _schema(
        ("id", T.LongType()), ("payment_id", T.LongType()), ("car_booking_id", T.LongType()),
        ("payto", T.LongType()), ("amount_paid", MONEY), ("profit", MONEY), ("notes", T.StringType()),
    ),
    "gateway_responses": _schema(
        ("order_id", T.StringType()), ("http_status", T.IntegerType()), ("body", T.StringType()),
    ),
    "subscriptions": _schema(
        ("id", T.LongType()), ("vendor_id", T.LongType()), ("status", T.StringType()), ("amount", MONEY),
        ("start_date", TS), ("end_date", TS), ("created_on", TS), ("modified_on", TS),
        ("row_status", T.IntegerType()),
    ),
    "vendor_cars": _schema(
        ("id", T.LongType()), ("vendor_id", T.LongType()), ("car_brand_id", T.LongType()),
        ("car_model_id", T.LongType()), ("vehicle_number", T.StringType()),
        ("is_approved", T.IntegerType()), ("modified_on", TS), ("row_status", T.IntegerType()),
    ),
    "vendor_car_listings": _schema(
        ("id", T.LongType()), ("vendor_car_id", T.LongType()), ("start_listing_date", TS),
        ("end_listing_date", TS), ("is_cancelled", T.IntegerType()), ("created_on", TS),
        ("modified_on", TS), ("row_status", T.IntegerType()),
    ),
    "account_transactions": _schema(
        ("id", T.LongType()), ("transaction_type", T.StringType()), ("amount", MONEY),
        ("notes", T.StringType()), ("transaction_date", TS), ("created_on", TS), ("modified_on", TS),
        ("row_status", T.IntegerType()),
    ),
    "change_requests": _schema(
        ("seq", T.LongType()), ("kind", T.StringType()), ("received_on", TS),
        ("target_id", T.StringType()), ("end_date", T.StringType()),
        ("transaction_type", T.StringType()), ("amount", T.StringType()), ("notes", T.StringType()),
        ("transaction_date", T.StringType()), ("payment_id", T.StringType()),
        ("car_booking_id", T.StringType()), ("payto", T.StringType()),
        ("refund_target", T.StringType()),
    ),
}

# Pause periods of a car's listing. Not every extract carries this table; jobs that use
# it read it when present and otherwise see no pauses.
SCHEMAS["pause_listings"] = _schema(
    ("id", T.LongType()), ("vendor_car_id", T.LongType()), ("listing_id", T.LongType()),
    ("start_date", TS), ("end_date", TS), ("row_status", T.IntegerType()),
)
# Names of the catalogue codes that cars carry.
SCHEMAS["car_brands"] = _schema(("id", T.LongType()), ("brand", T.StringType()))
SCHEMAS["car_models"] = _schema(("id", T.LongType()), ("model_name", T.StringType()))
OPTIONAL_TABLES = {"pause_listings", "car_brands", "car_models"}

# Column that identifies a row, per table; tables without one keep repeated rows.
KEYS = {
    "users": "id",
    "car_bookings": "id",
    "payment": "id",
    "payment_tracker": "id",
    "gateway_responses": "order_id",
    "subscriptions": "id",
    "vendor_cars": "id",
    "vendor_car_listings": "id",
    "account_transactions": "id",
    "change_requests": "seq",
}

TABLE_NAMES = [n for n in SCHEMAS if n not in OPTIONAL_TABLES]
KEYS |= {name: "id" for name in OPTIONAL_TABLES}
