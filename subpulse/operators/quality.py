"""Data-quality checks. Each returns the violating rows; empty means pass.

Checks are lazy DataFrames like every other operator, so they run on the
cluster and only the caller's action starts a job. ``data_tests`` evaluates
the project's declared tests into one summary row per test.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subpulse.functions.parsing import NUMBER_PATTERN, parse_timestamp
from subpulse.operators.cleaning import SUBSCRIPTION_KEY, typed_spend
from subpulse.operators.revenue import net_contribution


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur on more than one row, with their count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Combinations of ``columns`` (NULLs grouping together) on more than one row."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def check_equal(actual: DataFrame, expected: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Set difference both ways, labelled ``extra`` (only in actual) or ``missing``.

    Duplicates are ignored and NULLs equal NULLs, as in SQL ``EXCEPT``.
    """
    cols = list(columns or actual.columns)
    a = actual.select(*cols)
    b = expected.select(*cols)
    return a.subtract(b).select(F.lit("extra").alias("side"), *cols).unionByName(
        b.subtract(a).select(F.lit("missing").alias("side"), *cols)
    )


def check_expression(df: DataFrame, condition: Column) -> DataFrame:
    """Rows where ``condition`` is false; a NULL condition passes."""
    return df.where(~F.coalesce(condition, F.lit(True)))


def cac_condition(tolerance: float = 0.0001) -> Column:
    """CAC equals spend over new users within ``tolerance`` when there are new users."""
    ok = F.abs(F.col("cac").cast("double") - F.col("spend") / F.col("new_user_count")) <= tolerance
    return F.when(F.col("new_user_count") > 0, ok)


def check_cac(cac: DataFrame, tolerance: float = 0.0001) -> DataFrame:
    return check_expression(cac, cac_condition(tolerance))


def reconcile_ltv(ltv: DataFrame, amounts: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Users whose latest LTV differs from net revenue recomputed up to that day."""
    latest = ltv.groupBy("user_id").agg(
        F.max("event_date").alias("event_date"), F.max_by("ltv", "event_date").alias("ltv")
    )
    per_day = amounts.groupBy("user_id", "event_date").agg(F.sum(net_contribution(True)).alias("net"))
    joined = latest.join(
        per_day.withColumnRenamed("event_date", "day"), "user_id", "left"
    ).where(F.col("day").isNull() | (F.col("day") <= F.col("event_date")))
    expected = joined.groupBy("user_id", "event_date", "ltv").agg(
        F.coalesce(F.sum("net"), F.lit(0).cast("decimal(23,2)")).cast("double").alias("expected")
    )
    return expected.where(F.abs(F.col("ltv") - F.col("expected")) > tolerance)


def reconcile_week0(retention: DataFrame, events: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Cohort weeks whose week-0 share differs from a recount over signup day to day 6."""
    from subpulse.functions.dates import week_monday
    from subpulse.functions.money import ratio_half_up

    sign = (
        events.where(F.col("event_type") == "signup")
        .select("user_id", F.col("event_date").alias("signup_date"))
        .distinct()
        .withColumn("cohort_week", week_monday(F.col("signup_date")))
    )
    days = events.select("user_id", F.col("event_date").alias("active_date")).distinct()
    active = (
        sign.join(days, "user_id")
        .where(F.col("active_date").between(F.col("signup_date"), F.date_add("signup_date", 6)))
        .select("cohort_week", "user_id")
    )
    sizes = sign.groupBy("cohort_week").agg(F.count_distinct("user_id").alias("size"))
    kept = active.groupBy("cohort_week").agg(F.count_distinct("user_id").alias("kept"))
    expected = sizes.join(kept, "cohort_week", "left").select(
        "cohort_week", ratio_half_up(F.coalesce("kept", F.lit(0)), F.col("size"), 10, 4).alias("expected")
    )
    joined = retention.select("cohort_week", "week_0").join(expected, "cohort_week", "full")
    bad = (
        F.col("week_0").isNull()
        | F.col("expected").isNull()
        | (F.abs(F.col("week_0") - F.col("expected")) > F.lit(tolerance))
    )
    return joined.where(bad).select("cohort_week", "week_0", "expected")


def raw_event_null_keys(raw_events: DataFrame) -> DataFrame:
    """Raw event rows missing an event id or a user id (blank ids are not missing)."""
    return raw_events.where(F.col("event_id").isNull() | F.col("user_id").isNull())


def unique_event_ids(clean: DataFrame) -> DataFrame:
    """Event ids held by more than one cleaned row (``event_id, n_rows``)."""
    return check_unique(clean, "event_id")


def spend_conflicts(raw_spend: DataFrame) -> DataFrame:
    """Spend keys delivered more than once, with the spread of their values."""
    typed = typed_spend(raw_spend)
    return (
        typed.groupBy("spend_date", "channel")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("spend").alias("n_distinct_spend"),
            F.min("spend").alias("min_spend"),
            F.max("spend").alias("max_spend"),
        )
        .where(F.col("n_rows") > 1)
    )


def subscription_conflicts(raw_subscriptions: DataFrame) -> DataFrame:
    """Version keys delivered more than once: exact copies (1 distinct row) or conflicts."""
    whole = F.struct(*[F.col(c) for c in raw_subscriptions.columns])
    keyed = raw_subscriptions.select(
        "subscription_id",
        "user_id",
        "status",
        parse_timestamp(F.col("created_at")).alias("created_at"),
        whole.alias("row"),
    )
    return (
        keyed.groupBy(*SUBSCRIPTION_KEY)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("row").alias("n_distinct"))
        .where(F.col("n_rows") > 1)
    )


def event_parse_failures(raw_events: DataFrame) -> DataFrame:
    """Raw rows that cleaning drops or nulls, one row per reason."""
    def bad_number(c: str) -> Column:
        return F.col(c).isNotNull() & ~F.col(c).rlike(NUMBER_PATTERN)

    reasons = F.array_compact(
        F.array(
            F.when(F.col("event_id").isNull(), F.lit("null_event_id")),
            F.when(F.col("user_id").isNull(), F.lit("null_user_id")),
            F.when(parse_timestamp(F.col("timestamp")).isNull(), F.lit("bad_timestamp")),
            F.when(bad_number("amount"), F.lit("bad_amount")),
            F.when(bad_number("tax"), F.lit("bad_tax")),
        )
    )
    return raw_events.select(
        "event_id", "user_id", "timestamp", "amount", "tax", F.explode(reasons).alias("reason")
    )


def missing_rates(rates: DataFrame, first_day, last_day, target: str = "EUR") -> DataFrame:
    """Days on which a converting currency has no rate into ``target``, or conflicting ones."""
    from subpulse.functions.dates import parse_day

    usable = rates.where((F.col("to_currency") == target) & F.col("date").isNotNull() & F.col("rate").isNotNull())
    currencies = usable.select("from_currency").distinct()
    days = F.sequence(F.lit(parse_day(first_day)), F.lit(parse_day(last_day)), F.expr("interval 1 day"))
    grid = currencies.select(F.explode(days).alias("day"), "from_currency")
    per_day = usable.groupBy(F.col("date").alias("day"), "from_currency").agg(
        F.count_distinct("rate").alias("n_rates")
    )
    joined = grid.join(per_day, ["day", "from_currency"], "left").select(
        "day", "from_currency", F.coalesce("n_rates", F.lit(0)).cast("bigint").alias("n_rates")
    )
    return joined.where(F.col("n_rates") != 1).select(
        "day",
        "from_currency",
        F.when(F.col("n_rates") == 0, "missing").otherwise("conflicting").alias("reason"),
        "n_rates",
    )


def data_tests(tables: dict[str, DataFrame], rates_source: DataFrame) -> DataFrame:
    """The project's declared tests over built tables: one row per test with its failure count.

    ``tables`` maps model names (clean_events, clean_subscriptions,
    clean_marketing_spend, clean_currency_rates, users_first_event,
    daily_active_users, cac_by_channel, ltv_per_user) to DataFrames.
    Every test is reported, failing or not.
    """
    specs: list[tuple[str, str, str, DataFrame]] = []

    def not_null(model: str, col: str) -> None:
        specs.append((model, "not_null", col, check_not_null(tables[model], col)))

    def unique(model: str, col: str) -> None:
        specs.append((model, "unique", col, check_unique(tables[model], col)))

    def combo(model: str, cols: list[str]) -> None:
        specs.append((model, "unique_combination", ",".join(cols), check_unique_combination(tables[model], cols)))

    not_null("clean_events", "event_id")
    unique("clean_events", "event_id")
    not_null("clean_events", "user_id")
    not_null("clean_subscriptions", "subscription_id")
    not_null("clean_subscriptions", "user_id")
    combo("clean_subscriptions", SUBSCRIPTION_KEY)
    for c in ("spend_date", "channel", "spend"):
        not_null("clean_marketing_spend", c)
    combo("clean_marketing_spend", ["spend_date", "channel"])
    for c in ("date", "from_currency", "to_currency"):
        not_null("clean_currency_rates", c)
    rate_cols = ["date", "from_currency", "to_currency", "rate"]
    specs.append(
        ("clean_currency_rates", "equality", ",".join(rate_cols), check_equal(tables["clean_currency_rates"], rates_source, rate_cols))
    )
    unique("users_first_event", "user_id")
    not_null("users_first_event", "user_id")
    not_null("users_first_event", "first_event_date")
    not_null("daily_active_users", "event_date")
    not_null("daily_active_users", "user_id")
    specs.append(
        ("cac_by_channel", "expression", "new_user_count,spend,cac", check_cac(tables["cac_by_channel"]))
    )
    not_null("ltv_per_user", "user_id")
    combo("ltv_per_user", ["user_id", "event_date"])

    parts = [
        violations.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(model).alias("model"), F.lit(test).alias("test"), F.lit(cols).alias("columns"), "failures"
        )
        for model, test, cols, violations in specs
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
