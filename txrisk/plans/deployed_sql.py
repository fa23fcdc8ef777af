"""SQL specifications (DuckDB dialect) for scoring arriving purchases with the fixed ensemble."""

from .explain_sql import NODES_CTE, WALK_CTE
from .ingest_sql import LINES_CTE, STREAM_RISK_SCORING
from .reports_sql import CLEAN_CTE

STREAM_RISK_SCORING_BATCH = STREAM_RISK_SCORING

SCORE_PARTIAL_PURCHASES = f"""WITH RECURSIVE {CLEAN_CTE}, {LINES_CTE},
past AS (
  SELECT purchase_value, age, CAST(hour(purchase_time) AS DOUBLE) AS hour_of_day,
         (epoch_us(purchase_time) - epoch_us(signup_time)) / 1e6 AS time_since_signup
  FROM clean
),
means AS (
  SELECT avg(purchase_value) FILTER (isfinite(purchase_value)) AS m_value, avg(age) FILTER (isfinite(age)) AS m_age,
         avg(hour_of_day) AS m_hour, avg(time_since_signup) AS m_since
  FROM past
),
keyed AS (SELECT row_number() OVER () AS purchase_id, * FROM lines),
known AS (
  SELECT purchase_id, purchase_value, age, CAST(hour(purchase_time) AS DOUBLE) AS hour_of_day,
         (epoch_us(purchase_time) - epoch_us(signup_time)) / 1e6 AS time_since_signup
  FROM keyed
),
feat AS (
  SELECT purchase_id, coalesce(purchase_value, m_value) AS purchase_value, coalesce(age, m_age) AS age,
         coalesce(hour_of_day, m_hour) AS hour_of_day, coalesce(time_since_signup, m_since) AS time_since_signup
  FROM known, means
),
{NODES_CTE},
{WALK_CTE},
prob AS (SELECT purchase_id, 1 / (1 + exp(-raw_output)) AS p FROM scored WHERE model_name = 'gbt_small')
SELECT k.feed_file, k.line_no,
       list_filter([CASE WHEN n.age IS NULL THEN 'age' END, CASE WHEN n.hour_of_day IS NULL THEN 'hour_of_day' END,
                    CASE WHEN n.purchase_value IS NULL THEN 'purchase_value' END,
                    CASE WHEN n.time_since_signup IS NULL THEN 'time_since_signup' END], lambda x: x IS NOT NULL) AS filled_features,
       prob.p AS fraud_probability, CASE WHEN prob.p < 0.4 THEN 'low' WHEN prob.p < 0.7 THEN 'medium' ELSE 'high' END AS risk_band,
       prob.p >= 0.5 AS high_risk
FROM prob JOIN keyed k ON k.purchase_id = prob.purchase_id JOIN known n ON n.purchase_id = prob.purchase_id"""
