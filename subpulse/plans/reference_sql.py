"""Independent DuckDB SQL for the reports, used to test the Spark plans.

Each constant states one report's result directly from the raw tables
(``app_events``, ``subscriptions``, ``marketing_spend``, ``currency_rates``
registered as views), for the standard window 2025-12-25 .. 2026-04-24 and
calendar 2026-01-01 .. 2026-03-31. The SQL is written from the report
definitions, not from the Spark code, so agreement between the two is
evidence that both are right.

Two dialect notes: DuckDB rounds doubles to decimals differently from
Spark, so money goes through its shortest decimal text first
(``x::VARCHAR::DECIMAL``); ratios that must round half up are computed with
integer division.
"""

from __future__ import annotations

W_START = "DATE '2025-12-25'"
W_END = "DATE '2026-04-24'"
CAL_START = "DATE '2026-01-01'"
CAL_END = "DATE '2026-03-31'"

TS = r"'^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$'"
ZONE = r"'(Z|[+-]\d{2}:\d{2})$'"
NUM = r"'^[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)$'"
DAY = r"'^\d{4}-\d{2}-\d{2}$'"


def _ts(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, {TS}) THEN timezone('UTC', TRY_CAST(CASE WHEN regexp_matches({c}, {ZONE}) "
        f"THEN {c} ELSE {c} || 'Z' END AS TIMESTAMPTZ)) END"
    )


def _num(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {NUM}) THEN TRY_CAST({c} AS DOUBLE) END"


def _day(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {DAY}) THEN TRY_CAST({c} AS DATE) END"


def _cents(x: str, scale: int = 2, precision: int = 12) -> str:
    return f"CASE WHEN isfinite({x}) THEN TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL({precision},{scale})) END"


EVENTS_TYPED = f"""
ev_typed AS (
  SELECT event_id, user_id, refers_to_event_id,
         coalesce(trim(acquisition_channel, ' '), 'unknown') AS channel,
         event_type, page, schema_version,
         {_num('amount')} AS amount,
         CASE WHEN currency IS NULL OR trim(currency, ' ') = '' THEN 'USD' ELSE upper(trim(currency, ' ')) END AS currency,
         {_num('tax')} AS tax,
         {_ts('"timestamp"')} AS o_ts,
         CASE WHEN {_ts('"timestamp"')} IS NOT NULL THEN TRY_CAST(substr("timestamp", 1, 10) AS DATE) END AS event_date
  FROM app_events
)"""

EVENTS = f"""{EVENTS_TYPED},
ev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY event_id, user_id, event_type, o_ts
      ORDER BY event_date DESC NULLS LAST, refers_to_event_id DESC NULLS LAST, channel DESC NULLS LAST,
               page DESC NULLS LAST, schema_version DESC NULLS LAST, amount DESC NULLS LAST,
               currency DESC NULLS LAST, tax DESC NULLS LAST) AS rn
    FROM ev_typed
    WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND o_ts IS NOT NULL
      AND event_date BETWEEN {W_START} AND {W_END}
  ) WHERE rn = 1
)"""

RATES = f"""
rates AS (
  SELECT {_day('date')} AS date, from_currency, to_currency, {_num('rate')} AS rate FROM currency_rates
)"""

AMOUNTS = f"""{EVENTS},{RATES},
day_rate AS (
  SELECT date, from_currency, max(rate) AS rate FROM rates
  WHERE to_currency = 'EUR' AND date IS NOT NULL AND rate IS NOT NULL GROUP BY 1, 2
),
amounts AS (
  SELECT e.event_id, e.user_id, e.amount, e.channel, e.tax, e.currency, e.event_type, e.o_ts, e.event_date,
         CASE WHEN e.currency = 'EUR' THEN NULL ELSE r.rate END AS rate,
         CASE WHEN e.currency = 'EUR' THEN {_cents('e.amount')} ELSE {_cents('e.amount * r.rate')} END AS amount_in_euros,
         CASE WHEN e.currency = 'EUR' THEN {_cents('e.tax')} ELSE {_cents('e.tax * r.rate')} END AS tax_in_euros
  FROM ev e LEFT JOIN day_rate r ON e.currency = r.from_currency AND e.event_date = r.date
  WHERE e.event_type IN ('purchase', 'refund')
)"""

def _subs(keep_raw_end: bool = False) -> str:
    raw_end = "end_date AS raw_end_date, " if keep_raw_end else ""
    raw_end_order = ", raw_end_date DESC NULLS LAST" if keep_raw_end else ""
    return f"""
sub_typed AS (
  SELECT subscription_id, user_id, plan_id, {_num('price')} AS price, status,
         upper(trim(currency, ' ')) AS currency, {_day('start_date')} AS start_date,
         {_ts('created_at')} AS created_at,
         CASE WHEN {_ts('created_at')} IS NOT NULL THEN TRY_CAST(substr(created_at, 1, 10) AS DATE) END AS event_date,
         {raw_end}coalesce({_day('end_date')}, DATE '9999-12-31') AS end_date
  FROM subscriptions
),
subs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY subscription_id, user_id, status, created_at
      ORDER BY plan_id DESC NULLS LAST, price DESC NULLS LAST, currency DESC NULLS LAST,
               start_date DESC NULLS LAST, event_date DESC NULLS LAST, end_date DESC NULLS LAST{raw_end_order}) AS rn
    FROM sub_typed
    WHERE subscription_id IS NOT NULL AND user_id IS NOT NULL AND created_at IS NOT NULL
      AND event_date BETWEEN {W_START} AND {W_END}
  ) WHERE rn = 1
)"""


SUBS = _subs()

SPEND = f"""
spend_typed AS (
  SELECT {_day('date')} AS spend_date, trim(channel, ' ') AS channel, {_num('spend')} AS spend FROM marketing_spend
),
spend AS (
  SELECT spend_date, channel, max(spend) AS spend FROM spend_typed
  WHERE spend_date IS NOT NULL AND channel IS NOT NULL AND spend IS NOT NULL
    AND spend_date BETWEEN {W_START} AND {W_END}
  GROUP BY 1, 2
)"""

FIRST_SEEN = """
first_seen AS (SELECT user_id, min(event_date) AS first_event_date FROM ev GROUP BY 1)"""

DAU = f"""{FIRST_SEEN},
dau AS (
  SELECT d.user_id, d.event_date, f.first_event_date,
         CAST(CASE WHEN d.event_date = f.first_event_date THEN 1 ELSE 0 END AS INTEGER) AS is_new_user
  FROM (SELECT DISTINCT user_id, event_date FROM ev) d LEFT JOIN first_seen f USING (user_id)
)"""

CHANNELS = """
channels AS (
  SELECT user_id, arg_min(channel, (o_ts, event_id)) AS channel FROM ev WHERE event_type = 'signup' GROUP BY 1
)"""

CAC = f"""{DAU},{SPEND},
new_counts AS (
  SELECT n.event_date, s.channel, count(*) AS new_user_count
  FROM (SELECT user_id, event_date FROM dau WHERE is_new_user = 1) n
  JOIN (SELECT user_id, channel FROM ev WHERE event_type = 'signup') s USING (user_id)
  GROUP BY 1, 2
),
cac AS (
  SELECT s.spend_date AS event_date, s.channel, c.new_user_count,
         CASE WHEN s.spend < 0 THEN 0.0 ELSE s.spend END AS spend,
         CASE WHEN c.new_user_count > 0 THEN {_cents('(CASE WHEN s.spend < 0 THEN 0.0 ELSE s.spend END) / c.new_user_count', 4)} END AS cac
  FROM spend s LEFT JOIN new_counts c ON c.event_date = s.spend_date AND c.channel = s.channel
)"""

USER_DAILY = f"""{AMOUNTS},{CHANNELS},
user_daily AS (
  SELECT a.user_id, coalesce(c.channel, 'unknown') AS channel, a.event_date,
         CAST(coalesce(sum(CASE WHEN a.event_type = 'purchase' THEN a.amount_in_euros - coalesce(a.tax_in_euros, 0)
                                WHEN a.event_type = 'refund' THEN -a.amount_in_euros END), 0) AS DOUBLE) AS ltv,
         coalesce(sum(CASE WHEN a.event_type = 'purchase' THEN a.amount_in_euros - coalesce(a.tax_in_euros, 0)
                           WHEN a.event_type = 'refund' THEN -a.amount_in_euros END), 0) AS revenue
  FROM amounts a LEFT JOIN channels c USING (user_id)
  GROUP BY a.user_id, c.channel, a.event_date
)"""

LTV = f"""{USER_DAILY},
ltv_days AS (
  SELECT u.user_id, u.channel, CAST(d.day AS DATE) AS event_date
  FROM (SELECT user_id, any_value(channel) AS channel, min(event_date) AS first_day FROM user_daily GROUP BY 1) u,
       LATERAL (SELECT unnest(generate_series(u.first_day, {W_END}, INTERVAL 1 DAY)) AS day) d
),
ltv AS (
  SELECT l.user_id, l.channel, l.event_date,
         CAST((SELECT sum(x.revenue) FROM user_daily x WHERE x.user_id = l.user_id AND x.event_date <= l.event_date) AS DOUBLE) AS ltv
  FROM ltv_days l
)"""


def _q(ctes: str, body: str) -> str:
    return "WITH " + ctes.strip().lstrip(",").strip() + "\n" + body.strip()


CLEAN_EVENTS = _q(EVENTS, "SELECT * FROM ev")
CLEAN_SUBSCRIPTIONS = _q(SUBS, "SELECT * FROM subs")
CLEAN_MARKETING_SPEND = _q(SPEND, "SELECT spend_date, channel, spend, current_date AS event_date FROM spend")
CLEAN_CURRENCY_RATES = _q(RATES, "SELECT * FROM rates")
AMOUNTS_TO_EUROS = _q(AMOUNTS, "SELECT * FROM amounts")
USERS_FIRST_EVENT = _q(EVENTS + "," + FIRST_SEEN, "SELECT * FROM first_seen")
DAILY_ACTIVE_USERS = _q(EVENTS + "," + DAU, "SELECT * FROM dau")
DAU_COUNTS = _q(
    EVENTS + "," + DAU,
    """SELECT event_date, count(*) AS active_users, count(*) FILTER (WHERE is_new_user = 1) AS new_users,
              count(*) - count(*) FILTER (WHERE is_new_user = 1) AS returning_users
       FROM dau GROUP BY 1""",
)
DAILY_REVENUE_GROSS = _q(
    AMOUNTS,
    "SELECT event_date, CAST(sum(amount_in_euros) AS DECIMAL(22,2)) AS gross_revenue FROM amounts "
    "WHERE event_type = 'purchase' GROUP BY 1",
)
DAILY_REVENUE_NET = _q(
    AMOUNTS,
    """SELECT CAST(o_ts AS DATE) AS date_day,
              CAST(sum(CASE WHEN event_type = 'purchase' THEN amount_in_euros - tax_in_euros
                            WHEN event_type = 'refund' THEN -amount_in_euros END) AS DECIMAL(23,2)) AS net_revenue,
              max(event_date) AS event_date
       FROM amounts GROUP BY 1""",
)
MRR_LEDGER_BODY = f"""
ledger AS (
  SELECT CAST(d.day AS DATE) AS date_day, s.subscription_id, s.user_id, s.price AS mrr_value, s.status, s.event_date,
         s.plan_id, s.currency
  FROM subs s,
       LATERAL (SELECT unnest(generate_series(greatest(s.start_date, {CAL_START}), least(s.end_date, {CAL_END}), INTERVAL 1 DAY)) AS day) d
  WHERE s.start_date IS NOT NULL AND s.end_date >= s.start_date
    AND greatest(s.start_date, {CAL_START}) <= least(s.end_date, {CAL_END})
)"""
MRR_DAILY = _q(SUBS + "," + MRR_LEDGER_BODY, "SELECT date_day, subscription_id, user_id, mrr_value, status, event_date FROM ledger")
DAILY_MRR_TOTAL = _q(SUBS + "," + MRR_LEDGER_BODY, "SELECT date_day, sum(mrr_value) AS mrr FROM ledger GROUP BY 1")
MRR_BY_PLAN_DAILY = _q(
    SUBS + "," + MRR_LEDGER_BODY,
    "SELECT date_day, plan_id, currency, status, count(*) AS n_versions, sum(mrr_value) AS mrr FROM ledger GROUP BY 1, 2, 3, 4",
)

COHORTS = """
signups AS (SELECT DISTINCT user_id, event_date AS signup_date, CAST(date_trunc('week', event_date) AS DATE) AS cohort_week
            FROM ev WHERE event_type = 'signup'),
sizes AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM signups GROUP BY 1),
retained AS (
  SELECT s.cohort_week, CAST(floor(datediff('day', s.signup_date, d.event_date) / 7) AS INTEGER) AS week_number,
         count(DISTINCT s.user_id) AS retained_users
  FROM signups s JOIN (SELECT DISTINCT user_id, event_date FROM ev) d
    ON d.user_id = s.user_id AND d.event_date BETWEEN s.signup_date AND s.signup_date + 28
  GROUP BY 1, 2
)"""


def _half_up(n: str, d: str, scale: int, precision: int) -> str:
    f = 2 * 10**scale
    return (
        f"CAST(CAST((({f} * abs({n}) + abs({d})) // (2 * abs({d}))) * sign({n}) * sign({d}) AS DECIMAL(38,0)) "
        f"* CAST(1 AS DECIMAL(38,{scale})) / {10**scale} AS DECIMAL({precision},{scale}))"
    )


WEEKLY_COHORT_RETENTION = _q(
    EVENTS + "," + COHORTS,
    "SELECT z.cohort_week, "
    + ", ".join(
        f"CAST((max(CASE WHEN r.week_number = {k} THEN r.retained_users END) * 200 + z.cohort_size) // (2 * z.cohort_size) "
        f"AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS week_{k}"
        for k in range(5)
    )
    + " FROM sizes z LEFT JOIN retained r USING (cohort_week) GROUP BY z.cohort_week, z.cohort_size",
)
COHORT_RETENTION_COUNTS = _q(
    EVENTS + "," + COHORTS,
    "SELECT r.cohort_week, r.week_number, z.cohort_size, r.retained_users FROM retained r JOIN sizes z USING (cohort_week)",
)
CAC_BY_CHANNEL = _q(EVENTS + "," + CAC, "SELECT * FROM cac")
SIGNUP_CHANNELS_WITHOUT_SPEND = _q(
    EVENTS + "," + CAC,
    "SELECT c.event_date, c.channel, c.new_user_count FROM new_counts c "
    "WHERE NOT EXISTS (SELECT 1 FROM spend s WHERE s.spend_date = c.event_date AND s.channel = c.channel)",
)
USER_DAILY_REVENUE = _q(USER_DAILY, "SELECT user_id, channel, event_date, ltv FROM user_daily")
LTV_PER_USER = _q(LTV, "SELECT * FROM ltv")
REVENUE_BY_CURRENCY_DAILY = _q(
    EVENTS,
    """SELECT event_date, currency,
              count(*) FILTER (WHERE event_type = 'purchase') AS n_purchases,
              coalesce(sum(amount) FILTER (WHERE event_type = 'purchase' AND NOT isnan(amount)), 0) AS purchase_amount,
              count(*) FILTER (WHERE event_type = 'refund') AS n_refunds,
              coalesce(sum(amount) FILTER (WHERE event_type = 'refund' AND NOT isnan(amount)), 0) AS refund_amount
       FROM ev WHERE event_type IN ('purchase', 'refund') GROUP BY 1, 2""",
)
UNCONVERTED_REVENUE_REPORT = _q(
    AMOUNTS,
    """SELECT event_date, currency, event_type, count(*) AS n_rows, sum(amount) AS amount_total FROM amounts
       WHERE amount IS NOT NULL AND NOT isnan(amount) AND amount_in_euros IS NULL GROUP BY 1, 2, 3""",
)
REFUND_RATE_DAILY = _q(
    AMOUNTS,
    """SELECT event_date, n_purchases, n_refunds, purchases_eur, refunds_eur,
              CASE WHEN purchases_eur <> 0 THEN CAST(refunds_eur AS DOUBLE) / CAST(purchases_eur AS DOUBLE) END AS refund_rate
       FROM (SELECT event_date,
                    count(*) FILTER (WHERE event_type = 'purchase') AS n_purchases,
                    count(*) FILTER (WHERE event_type = 'refund') AS n_refunds,
                    CAST(coalesce(sum(amount_in_euros) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(22,2)) AS purchases_eur,
                    CAST(coalesce(sum(amount_in_euros) FILTER (WHERE event_type = 'refund'), 0) AS DECIMAL(22,2)) AS refunds_eur
             FROM amounts GROUP BY 1)""",
)
ORPHAN_REFUNDS = _q(
    EVENTS,
    """SELECT r.event_id, r.user_id, r.refers_to_event_id, r.amount, r.currency, r.o_ts, r.event_date,
              CASE WHEN r.refers_to_event_id IS NULL THEN 'no_reference' ELSE 'unknown_purchase' END AS reason
       FROM ev r
       WHERE r.event_type = 'refund'
         AND NOT EXISTS (SELECT 1 FROM ev p WHERE p.event_type = 'purchase'
                         AND p.event_id = r.refers_to_event_id AND p.user_id = r.user_id)""",
)
REVENUE_BY_CHANNEL_DAILY = _q(
    AMOUNTS + "," + CHANNELS,
    """SELECT a.event_date, coalesce(c.channel, 'unknown') AS channel,
              CAST(coalesce(sum(amount_in_euros) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(22,2)) AS purchases,
              CAST(coalesce(sum(amount_in_euros) FILTER (WHERE event_type = 'refund'), 0) AS DECIMAL(22,2)) AS refunds,
              CAST(coalesce(sum(CASE WHEN event_type = 'purchase' THEN amount_in_euros - coalesce(tax_in_euros, 0)
                                     WHEN event_type = 'refund' THEN -amount_in_euros END), 0) AS DECIMAL(23,2)) AS net
       FROM amounts a LEFT JOIN channels c USING (user_id) GROUP BY 1, 2""",
)
RAW_EVENT_NULL_KEYS = "SELECT * FROM app_events WHERE event_id IS NULL OR user_id IS NULL"
UNIQUE_EVENT_ID_CHECK = _q(
    EVENTS, "SELECT event_id, count(*) AS n_rows FROM ev WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"
)
SPEND_KEY_CONFLICTS = _q(
    SPEND,
    """SELECT spend_date, channel, count(*) AS n_rows, count(DISTINCT spend) AS n_distinct_spend,
              min(spend) AS min_spend, max(spend) AS max_spend
       FROM spend_typed GROUP BY 1, 2 HAVING count(*) > 1""",
)
SUBSCRIPTION_VERSION_CONFLICTS = f"""
SELECT subscription_id, user_id, status, {_ts('created_at')} AS created_at, count(*) AS n_rows,
       count(DISTINCT (subscription_id, user_id, plan_id, price, status, currency, start_date, created_at, end_date)) AS n_distinct
FROM subscriptions GROUP BY 1, 2, 3, 4 HAVING count(*) > 1"""
EVENT_PARSE_FAILURES = f"""
SELECT event_id, user_id, "timestamp", amount, tax, reason FROM (
  SELECT *, 'null_event_id' AS reason FROM app_events WHERE event_id IS NULL
  UNION ALL SELECT *, 'null_user_id' FROM app_events WHERE user_id IS NULL
  UNION ALL SELECT *, 'bad_timestamp' FROM app_events WHERE {_ts('"timestamp"')} IS NULL
  UNION ALL SELECT *, 'bad_amount' FROM app_events WHERE amount IS NOT NULL AND NOT regexp_matches(amount, {NUM})
  UNION ALL SELECT *, 'bad_tax' FROM app_events WHERE tax IS NOT NULL AND NOT regexp_matches(tax, {NUM})
)"""
LATE_ARRIVAL_REPORT = f"""
SELECT event_date, count(*) AS n_rows, count(*) FILTER (WHERE delay > 24) AS n_late_1d,
       count(*) FILTER (WHERE delay > 168) AS n_late_7d, max(delay) AS max_delay_hours
FROM (
  SELECT TRY_CAST(substr("timestamp", 1, 10) AS DATE) AS event_date,
         (epoch_us(timezone('UTC', received_at)) - epoch_us({_ts('"timestamp"')})) / 3600000000.0 AS delay
  FROM app_events WHERE {_ts('"timestamp"')} IS NOT NULL
) GROUP BY 1"""
ARPDAU_DAILY = _q(
    USER_DAILY + "," + DAU,
    """SELECT c.event_date, c.active_users, coalesce(CAST(r.net AS DOUBLE), 0.0) AS net_revenue,
              coalesce(CAST(r.net AS DOUBLE), 0.0) / c.active_users AS arpdau
       FROM (SELECT event_date, count(*) AS active_users FROM dau GROUP BY 1) c
       LEFT JOIN (SELECT event_date, sum(revenue) AS net FROM user_daily GROUP BY 1) r USING (event_date)""",
)
TRIAL_CONVERSION_BY_WEEK = _q(
    SUBS,
    """SELECT trial_week, count(*) AS trials, count(*) FILTER (WHERE converted) AS converted,
              count(*) FILTER (WHERE converted) / count(*) AS conversion_rate
       FROM (SELECT CAST(date_trunc('week', CAST(min(created_at) FILTER (WHERE status = 'trial') AS DATE)) AS DATE) AS trial_week,
                    coalesce(max(created_at) FILTER (WHERE status = 'active') >= min(created_at) FILTER (WHERE status = 'trial'), false) AS converted
             FROM subs GROUP BY subscription_id
             HAVING count(*) FILTER (WHERE status = 'trial') > 0)
       GROUP BY 1""",
)
MISSING_RATE_DAYS = _q(
    RATES,
    f"""SELECT g.day, g.from_currency, CASE WHEN coalesce(n.n_rates, 0) = 0 THEN 'missing' ELSE 'conflicting' END AS reason,
               coalesce(n.n_rates, 0) AS n_rates
        FROM (SELECT CAST(d.day AS DATE) AS day, c.from_currency
              FROM (SELECT DISTINCT from_currency FROM rates WHERE to_currency = 'EUR' AND date IS NOT NULL AND rate IS NOT NULL) c,
                   (SELECT unnest(generate_series({CAL_START}, {CAL_END}, INTERVAL 1 DAY)) AS day) d) g
        LEFT JOIN (SELECT date, from_currency, count(DISTINCT rate) AS n_rates FROM rates
                   WHERE to_currency = 'EUR' AND date IS NOT NULL AND rate IS NOT NULL GROUP BY 1, 2) n
          ON n.date = g.day AND n.from_currency = g.from_currency
        WHERE coalesce(n.n_rates, 0) <> 1""",
)
ROLLING_ACTIVE_USERS = _q(
    EVENTS,
    f"""SELECT day, dau, wau, mau, CASE WHEN mau > 0 THEN dau / mau END AS stickiness FROM (
          SELECT CAST(d.day AS DATE) AS day,
                 (SELECT count(DISTINCT user_id) FROM ev WHERE event_date = CAST(d.day AS DATE)) AS dau,
                 (SELECT count(DISTINCT user_id) FROM ev
                   WHERE event_date BETWEEN CAST(d.day AS DATE) - 6 AND CAST(d.day AS DATE)) AS wau,
                 (SELECT count(DISTINCT user_id) FROM ev
                   WHERE event_date BETWEEN CAST(d.day AS DATE) - 27 AND CAST(d.day AS DATE)) AS mau
          FROM (SELECT unnest(generate_series({W_START}, {W_END}, INTERVAL 1 DAY)) AS day) d)""",
)


LTV_CAC_RATIO = _q(
    LTV + "," + CAC,
    f"""SELECT t.event_date, t.channel, t.total_ltv, c.cac,
               CASE WHEN c.cac IS NULL OR c.cac = 0 THEN NULL ELSE
                 {_half_up('CAST(round(t.total_ltv * 10000) AS HUGEINT)', 'CAST(round(c.cac * 10000) AS HUGEINT)', 2, 20)} END
               AS ltv_cac_ratio
        FROM (SELECT event_date, channel, CAST(sum(CAST(ltv AS DECIMAL(20,2))) AS DECIMAL(20,4)) AS total_ltv
              FROM ltv GROUP BY 1, 2) t
        LEFT JOIN cac c ON c.event_date = t.event_date AND c.channel = t.channel""",
)
DAILY_KPIS = _q(
    AMOUNTS + "," + DAU + "," + SPEND + "," + SUBS + "," + MRR_LEDGER_BODY,
    f"""SELECT CAST(d.day AS DATE) AS day,
               coalesce(a.active_users, 0) AS active_users, coalesce(a.new_users, 0) AS new_users,
               g.gross_revenue, n.net_revenue, s.spend, m.mrr
        FROM (SELECT unnest(generate_series({W_START}, {W_END}, INTERVAL 1 DAY)) AS day) d
        LEFT JOIN (SELECT event_date, count(*) AS active_users, count(*) FILTER (WHERE is_new_user = 1) AS new_users
                   FROM dau GROUP BY 1) a ON a.event_date = CAST(d.day AS DATE)
        LEFT JOIN (SELECT event_date, CAST(sum(amount_in_euros) AS DECIMAL(22,2)) AS gross_revenue FROM amounts
                   WHERE event_type = 'purchase' GROUP BY 1) g ON g.event_date = CAST(d.day AS DATE)
        LEFT JOIN (SELECT CAST(o_ts AS DATE) AS date_day,
                          CAST(sum(CASE WHEN event_type = 'purchase' THEN amount_in_euros - tax_in_euros
                                        WHEN event_type = 'refund' THEN -amount_in_euros END) AS DECIMAL(23,2)) AS net_revenue
                   FROM amounts GROUP BY 1) n ON n.date_day = CAST(d.day AS DATE)
        LEFT JOIN (SELECT spend_date, sum(spend) AS spend FROM spend GROUP BY 1) s ON s.spend_date = CAST(d.day AS DATE)
        LEFT JOIN (SELECT date_day, sum(mrr_value) AS mrr FROM ledger GROUP BY 1) m ON m.date_day = CAST(d.day AS DATE)""",
)
SUBSCRIPTION_LATEST_STATE = _q(
    SUBS,
    """SELECT subscription_id, user_id, plan_id, price, status, currency, start_date, end_date, created_at, n_versions
       FROM (SELECT *, count(*) OVER (PARTITION BY subscription_id) AS n_versions,
                    row_number() OVER (PARTITION BY subscription_id ORDER BY created_at DESC, user_id DESC NULLS LAST,
                        status DESC NULLS LAST, plan_id DESC NULLS LAST, price DESC NULLS LAST, currency DESC NULLS LAST,
                        start_date DESC NULLS LAST, end_date DESC NULLS LAST) AS rn
             FROM subs) WHERE rn = 1""",
)
ACTIVE_SUBSCRIPTIONS_DAILY = _q(
    SUBS,
    f"""SELECT day, status, count(DISTINCT subscription_id) AS n_subscriptions FROM (
          SELECT d.day, v.subscription_id, v.status, v.start_date, v.end_date,
                 row_number() OVER (PARTITION BY d.day, v.subscription_id ORDER BY v.created_at DESC, v.user_id DESC NULLS LAST,
                     v.status DESC NULLS LAST, v.plan_id DESC NULLS LAST, v.price DESC NULLS LAST, v.currency DESC NULLS LAST,
                     v.start_date DESC NULLS LAST, v.end_date DESC NULLS LAST) AS rn
          FROM (SELECT CAST(unnest(generate_series({CAL_START}, {CAL_END}, INTERVAL 1 DAY)) AS DATE) AS day) d
          JOIN subs v ON CAST(v.created_at AS DATE) <= d.day)
        WHERE rn = 1 AND start_date IS NOT NULL AND start_date <= day AND day <= end_date
        GROUP BY 1, 2""",
)
SUBSCRIPTION_DATE_ANOMALIES = _q(
    _subs(keep_raw_end=True),
    f"""SELECT subscription_id, user_id, status, created_at, start_date, end_date, reason FROM (
          SELECT *, 'null_start' AS reason FROM subs WHERE start_date IS NULL
          UNION ALL SELECT *, 'end_before_start' FROM subs WHERE end_date < start_date
          UNION ALL SELECT *, 'unparsable_end' FROM subs WHERE raw_end_date IS NOT NULL AND {_day('raw_end_date')} IS NULL)""",
)
SIGNUP_TO_PURCHASE_CONVERSION = _q(
    EVENTS,
    """SELECT cohort_week, channel, count(*) AS signed_up, sum(p7) AS purchased_7d, sum(p28) AS purchased_28d,
              sum(p28) / count(*) AS rate_28d
       FROM (SELECT f.user_id, f.channel, CAST(date_trunc('week', f.signup_date) AS DATE) AS cohort_week,
                    max(CASE WHEN b.buy_date BETWEEN f.signup_date AND f.signup_date + 7 THEN 1 ELSE 0 END) AS p7,
                    max(CASE WHEN b.buy_date BETWEEN f.signup_date AND f.signup_date + 28 THEN 1 ELSE 0 END) AS p28
             FROM (SELECT user_id, arg_min(channel, (o_ts, event_id)) AS channel, arg_min(event_date, (o_ts, event_id)) AS signup_date
                   FROM ev WHERE event_type = 'signup' GROUP BY 1) f
             LEFT JOIN (SELECT DISTINCT user_id, event_date AS buy_date FROM ev WHERE event_type = 'purchase') b USING (user_id)
             GROUP BY 1, 2, 3)
       GROUP BY 1, 2""",
)
BLENDED_CAC_MONTHLY = _q(
    EVENTS + "," + FIRST_SEEN + "," + SPEND,
    """SELECT month, coalesce(spend, 0.0) AS spend, coalesce(new_users, 0) AS new_users,
              CASE WHEN coalesce(new_users, 0) > 0 THEN coalesce(spend, 0.0) / new_users END AS blended_cac
       FROM (SELECT CAST(date_trunc('month', spend_date) AS DATE) AS month,
                    sum(CASE WHEN spend < 0 THEN 0.0 ELSE spend END) AS spend FROM spend GROUP BY 1) s
       FULL JOIN (SELECT CAST(date_trunc('month', first_event_date) AS DATE) AS month, count(*) AS new_users
                  FROM first_seen GROUP BY 1) u USING (month)""",
)
COHORT_REVENUE_BY_WEEK = _q(
    AMOUNTS,
    """SELECT s.cohort_week, CAST(floor(datediff('day', s.signup_date, a.event_date) / 7) AS INTEGER) AS week_number,
              CAST(coalesce(sum(CASE WHEN a.event_type = 'purchase' THEN a.amount_in_euros - coalesce(a.tax_in_euros, 0)
                            WHEN a.event_type = 'refund' THEN -a.amount_in_euros END), 0) AS DECIMAL(23,2)) AS revenue,
              count(DISTINCT CASE WHEN a.event_type = 'purchase' THEN a.user_id END) AS paying_users
       FROM (SELECT DISTINCT user_id, event_date AS signup_date, CAST(date_trunc('week', event_date) AS DATE) AS cohort_week
             FROM ev WHERE event_type = 'signup') s
       JOIN amounts a ON a.user_id = s.user_id AND a.event_date BETWEEN s.signup_date AND s.signup_date + 34
       GROUP BY 1, 2""",
)
USER_PROFILE_SUMMARY = _q(
    USER_DAILY + "," + SUBS,
    """SELECT e.user_id, e.first_event_date, e.last_event_date, e.n_events, e.n_active_days,
              coalesce(c.channel, 'unknown') AS channel, e.n_purchases, coalesce(CAST(r.net AS DOUBLE), 0.0) AS net_revenue,
              st.subscription_status
       FROM (SELECT user_id, min(event_date) AS first_event_date, max(event_date) AS last_event_date, count(*) AS n_events,
                    count(DISTINCT event_date) AS n_active_days, count(*) FILTER (WHERE event_type = 'purchase') AS n_purchases
             FROM ev GROUP BY 1) e
       LEFT JOIN channels c USING (user_id)
       LEFT JOIN (SELECT user_id, sum(revenue) AS net FROM user_daily GROUP BY 1) r USING (user_id)
       LEFT JOIN (SELECT user_id, status AS subscription_status FROM (
                    SELECT user_id, status, row_number() OVER (
                        PARTITION BY user_id ORDER BY created_at DESC, status DESC NULLS LAST) AS rn FROM subs)
                  WHERE rn = 1) st USING (user_id)""",
)
CHANNEL_LTV_CAC_SPAN = _q(
    LTV + "," + SPEND,
    """SELECT channel, users, spend, total_ltv,
              CASE WHEN users > 0 THEN spend / users END AS cac,
              CASE WHEN users > 0 THEN total_ltv / users END AS ltv_per_user,
              CASE WHEN users > 0 AND spend / users <> 0 THEN (total_ltv / users) / (spend / users) END AS ratio
       FROM (SELECT channel, coalesce(u.users, 0) AS users, coalesce(p.spend, 0.0) AS spend,
                    coalesce(CAST(u.total_ltv AS DOUBLE), 0.0) AS total_ltv
             FROM (SELECT c.channel, count(*) AS users, sum(coalesce(CAST(l.ltv AS DECIMAL(20,2)), 0)) AS total_ltv
                   FROM channels c LEFT JOIN (SELECT user_id, arg_max(ltv, event_date) AS ltv FROM ltv GROUP BY 1) l USING (user_id)
                   GROUP BY 1) u
             FULL JOIN (SELECT channel, sum(CASE WHEN spend < 0 THEN 0.0 ELSE spend END) AS spend FROM spend GROUP BY 1) p
             USING (channel))""",
)
CAC_MATH_CHECK = _q(
    EVENTS + "," + CAC,
    "SELECT * FROM cac WHERE new_user_count > 0 AND abs(CAST(cac AS DOUBLE) - spend / new_user_count) > 0.0001",
)
RATES_EQUAL_SOURCE_CHECK = _q(
    RATES,
    "SELECT 'extra' AS side, * FROM (SELECT * FROM rates EXCEPT SELECT * FROM rates) "
    "UNION ALL SELECT 'missing', * FROM (SELECT * FROM rates EXCEPT SELECT * FROM rates)",
)
MONTHLY_MRR_MOVEMENTS = _q(
    SUBS,
    """, ends AS (SELECT CAST(e AS DATE) AS e FROM (VALUES (DATE '2025-12-31'), (DATE '2026-01-31'), (DATE '2026-02-28'),
                                                          (DATE '2026-03-31')) t(e)),
       forced AS (
         SELECT n.e, v.subscription_id, v.status, v.price, v.currency, v.start_date, v.end_date,
                row_number() OVER (PARTITION BY n.e, v.subscription_id ORDER BY v.created_at DESC, v.user_id DESC NULLS LAST,
                    v.status DESC NULLS LAST, v.plan_id DESC NULLS LAST, v.price DESC NULLS LAST, v.currency DESC NULLS LAST,
                    v.start_date DESC NULLS LAST, v.end_date DESC NULLS LAST) AS rn
         FROM ends n JOIN subs v ON CAST(v.created_at AS DATE) <= n.e),
       vals AS (
         SELECT e, subscription_id, currency, price AS value FROM forced
         WHERE rn = 1 AND status IN ('active', 'past_due') AND price IS NOT NULL AND price <> 0
           AND start_date <= e AND e <= end_date),
       months AS (SELECT CAST(e + 1 AS DATE) AS month_first, e AS prev_e, CAST(last_day(e + 1) AS DATE) AS cur_e FROM ends
                  WHERE e < DATE '2026-03-31'),
       pairs AS (
         SELECT m.month_first AS month, k.currency, k.subscription_id,
                coalesce(max(c.value), 0) AS cur, coalesce(max(p.value), 0) AS prev
         FROM months m
         JOIN (SELECT DISTINCT subscription_id, currency, e FROM vals) k ON k.e IN (m.prev_e, m.cur_e)
         LEFT JOIN vals c ON c.subscription_id = k.subscription_id AND c.currency IS NOT DISTINCT FROM k.currency AND c.e = m.cur_e
         LEFT JOIN vals p ON p.subscription_id = k.subscription_id AND p.currency IS NOT DISTINCT FROM k.currency AND p.e = m.prev_e
         GROUP BY 1, 2, 3)
    SELECT month, currency, sum(cur) AS mrr,
           sum(CASE WHEN prev = 0 AND cur <> 0 THEN cur ELSE 0 END) AS new,
           sum(CASE WHEN prev <> 0 AND cur <> 0 AND cur > prev THEN cur - prev ELSE 0 END) AS expansion,
           sum(CASE WHEN prev <> 0 AND cur <> 0 AND cur < prev THEN prev - cur ELSE 0 END) AS contraction,
           sum(CASE WHEN prev <> 0 AND cur = 0 THEN prev ELSE 0 END) AS churned
    FROM pairs GROUP BY 1, 2""",
)

PAID_MONTHS = """
paid AS (
  SELECT date_trunc('month', spend_date)::DATE AS month, channel, sum(greatest(spend, 0.0)) AS spend FROM spend GROUP BY 1, 2
)"""

CHANNEL_RETURN_ON_SPEND = _q(f"""{AMOUNTS},{SPEND},{PAID_MONTHS},
credited AS (
  SELECT date_trunc('month', p.event_date)::DATE AS month, p.amount_in_euros,
         coalesce((SELECT max((t.o_ts, t.channel)) FROM ev t
                   WHERE t.user_id = p.user_id AND t.o_ts <= p.o_ts AND t.channel NOT IN ('unknown', ''))[2], 'unknown') AS channel
  FROM amounts p WHERE p.event_type = 'purchase'
),
earned AS (SELECT month, channel, count(*) AS n_purchases, coalesce(sum(amount_in_euros), 0) AS revenue FROM credited GROUP BY 1, 2)""",
"""
SELECT month, channel, coalesce(n_purchases, 0) AS n_purchases, CAST(coalesce(revenue, 0) AS DECIMAL(22,2)) AS revenue,
       coalesce(spend, 0.0) AS spend, CASE WHEN spend > 0 THEN CAST(coalesce(revenue, 0) AS DOUBLE) / spend END AS return_on_spend
FROM earned FULL JOIN paid USING (month, channel)""")

REVENUE_BY_PLAN_MONTHLY = _q(f"""{AMOUNTS},{SUBS},
bought AS (
  SELECT p.event_id, p.user_id, p.o_ts, p.event_date, p.amount_in_euros, s.subscription_id, s.plan_id, s.status,
         row_number() OVER (PARTITION BY p.event_id, p.user_id, p.o_ts
                            ORDER BY s.created_at DESC NULLS LAST, s.subscription_id DESC, s.status DESC NULLS LAST) AS place
  FROM amounts p LEFT JOIN subs s ON s.user_id = p.user_id AND s.created_at <= p.o_ts
  WHERE p.event_type = 'purchase'
)""",
"""
SELECT date_trunc('month', event_date)::DATE AS month,
       CASE WHEN subscription_id IS NULL THEN 'none' ELSE plan_id END AS plan_id,
       CASE WHEN subscription_id IS NULL THEN 'none' ELSE status END AS status,
       count(*) AS n_purchases, count(DISTINCT user_id) AS buyers, CAST(coalesce(sum(amount_in_euros), 0) AS DECIMAL(22,2)) AS revenue
FROM bought WHERE place = 1 GROUP BY 1, 2, 3""")

CAC_PAYBACK_BY_COHORT = _q(f"""{USER_DAILY},{SPEND},{PAID_MONTHS},
members AS (
  SELECT user_id, arg_min(channel, (o_ts, event_id)) AS channel, date_trunc('month', arg_min(event_date, (o_ts, event_id)))::DATE AS month
  FROM ev WHERE event_type = 'signup' GROUP BY 1
),
cohorts AS (
  SELECT month, channel, spend, (SELECT count(*) FROM members m WHERE m.month = paid.month AND m.channel = paid.channel) AS users
  FROM paid WHERE spend > 0
),
earned AS (SELECT m.month, m.channel, u.event_date, sum(u.revenue) AS revenue FROM members m JOIN user_daily u USING (user_id) GROUP BY 1, 2, 3),
reached AS (
  SELECT c.month, c.channel, min(e.event_date) AS day
  FROM cohorts c JOIN earned e USING (month, channel)
  WHERE (SELECT sum(x.revenue) FROM earned x WHERE x.month = e.month AND x.channel = e.channel AND x.event_date <= e.event_date)
        >= {_cents('c.spend', 2, 23)}
  GROUP BY 1, 2
)""",
"""
SELECT c.month AS cohort_month, c.channel, c.users, c.spend,
       CAST(coalesce((SELECT sum(revenue) FROM earned e WHERE e.month = c.month AND e.channel = c.channel), 0) AS DOUBLE) AS revenue,
       r.day AS payback_date, CAST(r.day - c.month AS INTEGER) AS payback_days
FROM cohorts c LEFT JOIN reached r USING (month, channel)""")

USER_SESSIONS = _q(f"""{EVENTS},
gaps AS (
  SELECT *, CASE WHEN o_ts - lag(o_ts) OVER (PARTITION BY user_id ORDER BY o_ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins FROM ev
),
visits AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY o_ts) AS visit FROM gaps)""",
"""
SELECT user_id, min(o_ts) AS session_start, max(o_ts) AS session_end, count(*) AS n_events,
       count(*) FILTER (event_type = 'purchase') AS n_purchases,
       min((o_ts, page)) FILTER (page IS NOT NULL)[2] AS entry_page, max((o_ts, page)) FILTER (page IS NOT NULL)[2] AS exit_page
FROM visits GROUP BY user_id, visit""")

PURCHASE_REFUND_LEDGER = _q(
    EVENTS,
    """SELECT event_id, user_id, o_ts, currency, amount, n_refunds, refunded, n_other_currency,
              CASE WHEN NOT isnan(amount) THEN refunded > 0 AND round(refunded, 2) > round(amount, 2) END AS over_refunded
       FROM (SELECT p.event_id, p.user_id, p.o_ts, p.currency, p.amount, count(r.event_id) AS n_refunds,
                    coalesce(sum(r.amount) FILTER (WHERE r.currency = p.currency AND NOT isnan(r.amount)), 0) AS refunded,
                    count(r.event_id) FILTER (WHERE r.currency <> p.currency) AS n_other_currency
             FROM (SELECT *, row_number() OVER (PARTITION BY event_id, user_id ORDER BY o_ts) AS place FROM ev WHERE event_type = 'purchase') p
             LEFT JOIN (SELECT * FROM ev WHERE event_type = 'refund') r
               ON r.refers_to_event_id = p.event_id AND r.user_id = p.user_id AND p.place = 1
             GROUP BY 1, 2, 3, 4, 5)""",
)
PURCHASE_FUNNEL = _q(
    EVENTS + "," + CHANNELS,
    """, a AS (SELECT user_id, o_ts FROM ev WHERE split_part(page, '?', 1) = '/pricing'),
       b AS (SELECT user_id, o_ts FROM ev WHERE split_part(page, '?', 1) = '/checkout'),
       c AS (SELECT user_id, o_ts FROM ev WHERE event_type = 'purchase'),
       ab AS (SELECT user_id, a.o_ts AS begun, b.o_ts FROM a JOIN b USING (user_id) WHERE b.o_ts > a.o_ts AND b.o_ts <= a.o_ts + INTERVAL 168 HOUR),
       abc AS (SELECT user_id FROM ab JOIN c USING (user_id) WHERE c.o_ts > ab.o_ts AND c.o_ts <= ab.begun + INTERVAL 168 HOUR),
       n AS (SELECT coalesce(channel, 'unknown') AS channel, count(*) AS n1,
                    count(*) FILTER (WHERE user_id IN (SELECT user_id FROM ab)) AS n2,
                    count(*) FILTER (WHERE user_id IN (SELECT user_id FROM abc)) AS n3
             FROM (SELECT DISTINCT user_id FROM a) LEFT JOIN channels USING (user_id) GROUP BY 1)
       SELECT channel, 1 AS step, 'pricing' AS step_name, n1 AS users, CAST(NULL AS DOUBLE) AS conversion FROM n
       UNION ALL SELECT channel, 2, 'checkout', n2, n2 / n1 FROM n
       UNION ALL SELECT channel, 3, 'purchase', n3, CASE WHEN n2 > 0 THEN n3 / n2 END FROM n""",
)
# Counted day by day: each day of a billing period earns the same share of its price.
DEFERRED_REVENUE_MONTHLY = f"""
WITH latest AS ({SUBSCRIPTION_LATEST_STATE}),
terms AS (
  SELECT subscription_id, currency, price, start_date, end_date, CASE WHEN plan_id LIKE '%\\_yearly' ESCAPE '\\' THEN 12 ELSE 1 END AS months
  FROM latest WHERE price IS NOT NULL AND NOT isnan(price) AND start_date <= {CAL_END} AND status IS DISTINCT FROM 'trial'
),
counted AS (SELECT *, unnest(generate_series(0, datediff('month', start_date, {CAL_END}) // months)) AS n FROM terms),
periods AS (
  SELECT currency, price, CAST(start_date + to_months(CAST(n * months AS INTEGER)) AS DATE) AS begun,
         CAST(start_date + to_months(CAST((n + 1) * months AS INTEGER)) AS DATE) AS until, end_date
  FROM counted
),
days AS (
  SELECT currency, begun, price / (until - begun) AS part, CASE WHEN d = begun THEN price ELSE 0 END AS bill, CAST(d AS DATE) AS day
  FROM periods, unnest(generate_series(begun, until - 1, INTERVAL 1 DAY)) AS t(d)
  WHERE begun <= end_date AND d <= {CAL_END}
)
SELECT month, currency,
       sum(CASE WHEN day >= month THEN bill ELSE 0 END) AS billed,
       sum(CASE WHEN day >= month THEN part ELSE 0 END) AS earned,
       sum(bill) - sum(part) AS deferred
FROM (SELECT CAST(m AS DATE) AS month FROM generate_series({CAL_START}, {CAL_END}, INTERVAL 1 MONTH) AS g(m))
JOIN days ON day < month + INTERVAL 1 MONTH
GROUP BY 1, 2
"""

REFERENCE_SQL = {
    "dau_counts": DAU_COUNTS,
    "daily_mrr_total": DAILY_MRR_TOTAL,
    "mrr_by_plan_daily": MRR_BY_PLAN_DAILY,
    "cohort_retention_counts": COHORT_RETENTION_COUNTS,
    "signup_channels_without_spend": SIGNUP_CHANNELS_WITHOUT_SPEND,
    "user_daily_revenue": USER_DAILY_REVENUE,
    "revenue_by_currency_daily": REVENUE_BY_CURRENCY_DAILY,
    "unconverted_revenue_report": UNCONVERTED_REVENUE_REPORT,
    "refund_rate_daily": REFUND_RATE_DAILY,
    "orphan_refunds": ORPHAN_REFUNDS,
    "revenue_by_channel_daily": REVENUE_BY_CHANNEL_DAILY,
    "raw_event_null_keys": RAW_EVENT_NULL_KEYS,
    "unique_event_id_check": UNIQUE_EVENT_ID_CHECK,
    "spend_key_conflicts": SPEND_KEY_CONFLICTS,
    "subscription_version_conflicts": SUBSCRIPTION_VERSION_CONFLICTS,
    "event_parse_failures": EVENT_PARSE_FAILURES,
    "late_arrival_report": LATE_ARRIVAL_REPORT,
    "arpdau_daily": ARPDAU_DAILY,
    "trial_conversion_by_week": TRIAL_CONVERSION_BY_WEEK,
    "missing_rate_days": MISSING_RATE_DAYS,
    "rolling_active_users": ROLLING_ACTIVE_USERS,
    "daily_kpis": DAILY_KPIS,
    "subscription_latest_state": SUBSCRIPTION_LATEST_STATE,
    "active_subscriptions_daily": ACTIVE_SUBSCRIPTIONS_DAILY,
    "subscription_date_anomalies": SUBSCRIPTION_DATE_ANOMALIES,
    "signup_to_purchase_conversion": SIGNUP_TO_PURCHASE_CONVERSION,
    "blended_cac_monthly": BLENDED_CAC_MONTHLY,
    "cohort_revenue_by_week": COHORT_REVENUE_BY_WEEK,
    "user_profile_summary": USER_PROFILE_SUMMARY,
    "channel_ltv_cac_span": CHANNEL_LTV_CAC_SPAN,
    "cac_math_check": CAC_MATH_CHECK,
    "rates_equal_source_check": RATES_EQUAL_SOURCE_CHECK,
    "monthly_mrr_movements": MONTHLY_MRR_MOVEMENTS,
    "channel_return_on_spend": CHANNEL_RETURN_ON_SPEND,
    "revenue_by_plan_monthly": REVENUE_BY_PLAN_MONTHLY,
    "cac_payback_by_cohort": CAC_PAYBACK_BY_COHORT,
    "user_sessions": USER_SESSIONS,
    "purchase_refund_ledger": PURCHASE_REFUND_LEDGER,
    "purchase_funnel": PURCHASE_FUNNEL,
    "deferred_revenue_monthly": DEFERRED_REVENUE_MONTHLY,
}
