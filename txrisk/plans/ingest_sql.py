"""SQL specifications (DuckDB dialect) for the batch feed ingestion, over the view ``purchase_feed``."""

from .explain_sql import NODES_CTE, WALK_CTE
from .reports_sql import _strip

_TS_RE = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$'"
_NUM_RE = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_INT_RE = r"'^[+-]?[0-9]+$'"
FIELDS = ["user_id", "signup_time", "purchase_time", "purchase_value", "device_id", "source", "browser", "sex",
          "age", "ip_address", "class"]

_TEXT = ", ".join(f"nullif({_strip(c)}, '') AS {c}" for c in FIELDS)

LINES_CTE = f"""first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY feed_file, line_no ORDER BY received_at) AS rn FROM purchase_feed)
  WHERE rn = 1
),
t AS (SELECT feed_file, line_no, received_at, {_TEXT} FROM first),
p AS (
  SELECT feed_file, line_no, received_at,
    CASE WHEN regexp_full_match(user_id, {_INT_RE}) THEN TRY_CAST(user_id AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(signup_time, {_TS_RE}) THEN TRY_CAST(signup_time AS TIMESTAMP) END AS signup_time,
    CASE WHEN regexp_full_match(purchase_time, {_TS_RE}) THEN TRY_CAST(purchase_time AS TIMESTAMP) END AS purchase_time,
    CASE WHEN regexp_full_match(purchase_value, {_NUM_RE}) THEN TRY_CAST(purchase_value AS DOUBLE) END AS purchase_value,
    device_id, source, browser, sex,
    CASE WHEN regexp_full_match(age, {_NUM_RE}) THEN TRY_CAST(age AS DOUBLE) END AS age,
    CASE WHEN regexp_full_match(ip_address, {_NUM_RE}) THEN TRY_CAST(ip_address AS DOUBLE) END AS ip_address,
    CASE WHEN class IN ('0', '1') THEN CAST(class AS INTEGER) END AS class,
    signup_time AS t_signup, purchase_time AS t_purchase, purchase_value AS t_value, age AS t_age, ip_address AS t_ip
  FROM t
),
lines AS (
  SELECT feed_file, line_no, received_at, user_id, signup_time, purchase_time, purchase_value, device_id, source,
         browser, sex, age, ip_address, class
  FROM p
  WHERE user_id IS NOT NULL AND class IS NOT NULL
    AND (t_signup IS NULL OR signup_time IS NOT NULL) AND (t_purchase IS NULL OR purchase_time IS NOT NULL)
    AND (t_value IS NULL OR purchase_value IS NOT NULL) AND (t_age IS NULL OR age IS NOT NULL)
    AND (t_ip IS NULL OR ip_address IS NOT NULL)
)"""

INGEST_PURCHASE_FEED = f"WITH {LINES_CTE} SELECT * FROM lines"

# Valid lines scored by the boosted ensemble (trees walked recursively), with the risk gauge.
STREAM_RISK_SCORING = f"""WITH RECURSIVE {LINES_CTE},
keyed AS (SELECT row_number() OVER () AS purchase_id, * FROM lines),
feat AS (
  SELECT purchase_id, purchase_value, age, CAST(hour(purchase_time) AS DOUBLE) AS hour_of_day,
         (epoch_us(purchase_time) - epoch_us(signup_time)) / 1e6 AS time_since_signup
  FROM keyed
),
{NODES_CTE},
{WALK_CTE},
prob AS (SELECT purchase_id, 1 / (1 + exp(-raw_output)) AS p FROM scored WHERE model_name = 'gbt_small')
SELECT k.feed_file, k.line_no, prob.p AS fraud_probability,
       CASE WHEN prob.p < 0.4 THEN 'low' WHEN prob.p < 0.7 THEN 'medium' ELSE 'high' END AS risk_band,
       prob.p >= 0.5 AS high_risk
FROM prob JOIN keyed k ON k.purchase_id = prob.purchase_id"""
