"""Small builders for hand-written test inputs; every row the tests build is made up for the test."""

from subpulse.sources.schemas import RAW_EVENTS, RAW_RATES, RAW_SPEND, RAW_SUBSCRIPTIONS

EVENT_FIELDS = [f.name for f in RAW_EVENTS.fields]


def raw_events(spark, rows):
    """Raw event rows from dicts; missing fields are NULL."""
    data = [tuple(r.get(c) for c in EVENT_FIELDS) for r in rows]
    return spark.createDataFrame(data, RAW_EVENTS)


def raw_rates(spark, rows):
    return spark.createDataFrame(rows, RAW_RATES)


def raw_spend(spark, rows):
    return spark.createDataFrame(rows, RAW_SPEND)


def raw_subscriptions(spark, rows):
    fields = [f.name for f in RAW_SUBSCRIPTIONS.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in fields) for r in rows], RAW_SUBSCRIPTIONS)


def ev(eid, user, etype, ts, **kw):
    row = {"event_id": eid, "user_id": user, "event_type": etype, "timestamp": ts}
    row.update(kw)
    return row
