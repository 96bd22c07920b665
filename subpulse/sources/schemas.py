"""All-text schemas of the four raw feeds.

Every field is read as text so a bad value can never change a column's type;
typing is the cleaning jobs' work. Only ``received_at`` is a timestamp, set by
the loader.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()

EVENT_COLUMNS = [
    "event_id",
    "user_id",
    "refers_to_event_id",
    "acquisition_channel",
    "event_type",
    "page",
    "schema_version",
    "amount",
    "currency",
    "tax",
    "timestamp",
]

RAW_EVENTS = T.StructType(
    [T.StructField(c, _S, True) for c in EVENT_COLUMNS]
    + [T.StructField("received_at", T.TimestampType(), True)]
)

RAW_SUBSCRIPTIONS = T.StructType(
    [
        T.StructField(c, _S, True)
        for c in (
            "subscription_id",
            "user_id",
            "plan_id",
            "price",
            "status",
            "currency",
            "start_date",
            "created_at",
            "end_date",
        )
    ]
)

RAW_SPEND = T.StructType([T.StructField(c, _S, True) for c in ("date", "channel", "spend")])

RAW_RATES = T.StructType(
    [T.StructField(c, _S, True) for c in ("date", "from_currency", "to_currency", "rate")]
)

RAW_SCHEMAS = {
    "app_events": RAW_EVENTS,
    "subscriptions": RAW_SUBSCRIPTIONS,
    "marketing_spend": RAW_SPEND,
    "currency_rates": RAW_RATES,
}

CLEAN_EVENTS = T.StructType(
    [
        T.StructField("event_id", _S),
        T.StructField("user_id", _S),
        T.StructField("refers_to_event_id", _S),
        T.StructField("channel", _S),
        T.StructField("event_type", _S),
        T.StructField("page", _S),
        T.StructField("schema_version", _S),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", _S),
        T.StructField("tax", T.DoubleType()),
        T.StructField("o_ts", T.TimestampType()),
        T.StructField("event_date", T.DateType()),
    ]
)

# Cleaned events stored by the day they arrived, signups apart from the rest.
ARRIVED_EVENTS = T.StructType(
    [*CLEAN_EVENTS.fields, T.StructField("arrival_day", T.DateType()), T.StructField("is_signup", T.BooleanType())]
)

FIRST_SEEN = T.StructType(
    [T.StructField("user_id", _S), T.StructField("first_event_date", T.DateType())]
)

LTV = T.StructType(
    [
        T.StructField("user_id", _S),
        T.StructField("channel", _S),
        T.StructField("event_date", T.DateType()),
        T.StructField("ltv", T.DoubleType()),
    ]
)
