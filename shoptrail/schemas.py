"""Table schemas, defined as ordered mappings of column name to SQL type."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

# The event types that trackers may send.
VIEW = "product_view"
CART_ADD = "add_to_cart"
PURCHASE = "purchase"
SEARCH = "search"
EVENT_TYPES = (VIEW, CART_ADD, PURCHASE, SEARCH)

DELIVERY: Schema = {
    "delivery_id": "bigint",
    "delivered_at": "timestamp",
    "body": "string",
}

# Wire format: the fields of a JSON message.
MESSAGE: Schema = {
    "event_id": "string",
    "event_type": "string",
    "event_time": "string",
    "user_id": "string",
    "session_id": "string",
    "ingest_source": "string",
    "device_type": "string",
    "ip": "string",
    "user_agent": "string",
    "country": "string",
    "city": "string",
    "product_id": "string",
    "quantity": "int",
    "cart_value": "double",
    "cart_item_count": "int",
    "order_id": "string",
    "amount": "double",
    "currency": "string",
    "payment_method": "string",
    "items": "string",
    "search_term": "string",
    "results_count": "int",
}

INGESTED_EVENT: Schema = {**MESSAGE, "ingest_time": "timestamp"}
TIMESTAMPED_EVENT: Schema = {
    **INGESTED_EVENT,
    "event_time_ts": "timestamp",
    "ingest_time_ts": "timestamp",
}

BRONZE: Schema = {
    "delivery_id": "bigint",
    **INGESTED_EVENT,
    "ingest_date": "date",
    "ingest_hour": "int",
    "malformed": "boolean",
    "body": "string",
}
QUARANTINE: Schema = {**BRONZE, "reason": "string"}
SILVER: Schema = {**TIMESTAMPED_EVENT, "event_date": "date", "event_hour": "int"}

# Source tables in the shop's database. The first column is the primary key; all columns are required.
USERS: Schema = {
    "user_id": "string",
    "created_at": "timestamp",
    "updated_at": "timestamp",
    "country": "string",
    "city": "string",
    "signup_channel": "string",
    "device_preference": "string",
    "is_active": "boolean",
}
PRODUCTS: Schema = {
    "product_id": "string",
    "created_at": "timestamp",
    "updated_at": "timestamp",
    "category": "string",
    "brand": "string",
    "price": "decimal(10,2)",
    "is_active": "boolean",
    "currency": "string",
    "inventory_status": "string",
}

# Fact tables exposed to analysts and dashboards.
EVENT_FACTS: Schema = {
    "event_id": "string",
    "event_type": "string",
    "event_timestamp": "timestamp",
    "ingest_timestamp": "timestamp",
    "event_date": "date",
    "event_hour": "int",
    "user_id": "string",
    "user_country": "string",
    "user_city": "string",
    "user_signup_channel": "string",
    "user_device_preference": "string",
    "user_created_at": "timestamp",
    "user_is_active": "boolean",
    "product_id": "string",
    "product_category": "string",
    "product_brand": "string",
    "product_price": "decimal(10,2)",
    "product_currency": "string",
    "product_inventory_status": "string",
    "session_id": "string",
    "device_type": "string",
    "ip": "string",
    "country": "string",
    "city": "string",
    "quantity": "int",
    "cart_value": "decimal(10,2)",
    "cart_item_count": "int",
    "order_id": "string",
    "amount": "decimal(12,2)",
    "currency": "string",
    "payment_method": "string",
    "search_term": "string",
    "results_count": "int",
    "processing_latency_seconds": "bigint",
}
PURCHASE_FACTS: Schema = {
    "purchase_event_id": "string",
    "event_date": "date",
    "event_hour": "int",
    "purchase_timestamp": "timestamp",
    "order_id": "string",
    "user_id": "string",
    "user_signup_channel": "string",
    "user_country": "string",
    "product_id": "string",
    "product_category": "string",
    "product_brand": "string",
    "purchase_amount": "decimal(12,2)",
    "currency": "string",
    "payment_method": "string",
    "session_id": "string",
    "device_type": "string",
    "user_device_preference": "string",
    "purchase_date": "date",
    "purchase_hour": "int",
}
PURCHASE_LINE_FACTS: Schema = {
    "purchase_event_id": "string",
    "line_number": "int",
    "event_date": "date",
    "order_id": "string",
    "user_id": "string",
    "from_items": "boolean",
    "product_id": "string",
    "quantity": "int",
    "product_category": "string",
    "product_brand": "string",
    "product_price": "decimal(10,2)",
    "list_value": "decimal(21,2)",
}
SESSION_FACTS: Schema = {
    "session_id": "string",
    "user_id": "string",
    "event_date": "date",
    "event_hour": "int",
    "user_signup_channel": "string",
    "user_country": "string",
    "device_type": "string",
    "event_count": "bigint",
    "unique_products_viewed": "bigint",
    "product_views": "bigint",
    "add_to_cart_count": "bigint",
    "purchase_count": "bigint",
    "max_purchase_amount": "decimal(12,2)",
    "total_purchase_amount": "decimal(22,2)",
    "session_start_time": "timestamp",
    "session_end_time": "timestamp",
    "session_duration_minutes": "decimal(10,2)",
    "conversion_rate": "decimal(14,4)",
}
# Session measures at a finer grain, additionally grouped by hour and device.
SESSION_SLICES: Schema = {
    name: dtype
    for name, dtype in SESSION_FACTS.items()
    if name not in ("session_duration_minutes", "conversion_rate")
}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select only the schema's columns, in order, and cast them to the declared types."""
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.items())
    )
