"""SQL specifications (DuckDB dialect) stating what the reporting jobs return.

Each constant is one self-contained query over views named after the tables
(``purchases``, ``ip_ranges``, ``purchase_feed``, ``card_payments``). The tests run
them next to the Spark jobs and compare the rows. They are specifications, written
for clarity rather than speed.
"""

# Leading or trailing Unicode white space (RE2 syntax).
WS = r"'^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$'"


def _strip(col: str) -> str:
    return f"regexp_replace({col}, {WS}, '', 'g')"


def _nan_null(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


CLEAN_CTE = f"""
clean_src AS (
  SELECT purchase_id, user_id, signup_time, purchase_time, {_nan_null('purchase_value')} AS purchase_value,
         nullif({_strip('device_id')}, '') AS device_id, nullif({_strip('source')}, '') AS source,
         nullif({_strip('browser')}, '') AS browser, nullif({_strip('sex')}, '') AS sex,
         {_nan_null('age')} AS age, {_nan_null('ip_address')} AS ip_address, class
  FROM purchases
),
clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, purchase_time, purchase_value ORDER BY purchase_id) AS rn
    FROM clean_src) WHERE rn = 1
)"""

RANGES_CTE = f"""
ranges_trim AS (
  SELECT lower_bound_ip_address, upper_bound_ip_address, {_strip('country')} AS c FROM ip_ranges
),
ranges_clean AS (
  SELECT DISTINCT lower_bound_ip_address, upper_bound_ip_address,
         CASE WHEN c IS NULL OR c IN ('', 'nan') THEN 'Unknown' ELSE c END AS country
  FROM ranges_trim
  WHERE lower_bound_ip_address IS NOT NULL AND upper_bound_ip_address IS NOT NULL
    AND NOT isnan(lower_bound_ip_address) AND NOT isnan(upper_bound_ip_address)
    AND lower_bound_ip_address >= 0 AND lower_bound_ip_address <= upper_bound_ip_address
    AND upper_bound_ip_address <= 4294967295
),
ranges_one AS (
  SELECT lo, hi, country FROM (
    SELECT lower_bound_ip_address AS lo, upper_bound_ip_address AS hi, country,
           row_number() OVER (PARTITION BY lower_bound_ip_address ORDER BY upper_bound_ip_address DESC, country) AS rn
    FROM ranges_clean) WHERE rn = 1
)"""

GEO_CTE = f"""{CLEAN_CTE},{RANGES_CTE},
valid_ip AS (
  SELECT *, CAST(trunc(ip_address) AS BIGINT) AS ip_int FROM clean
  WHERE ip_address IS NOT NULL AND ip_address >= 0 AND ip_address <= 4294967295
),
geo AS (
  SELECT v.*, CASE WHEN r.hi IS NOT NULL AND v.ip_address <= r.hi THEN r.country ELSE 'Unknown' END AS country
  FROM valid_ip v ASOF LEFT JOIN ranges_one r ON v.ip_address >= r.lo
)"""


def _features(src: str) -> str:
    """Feature columns over relation ``src`` (the rows they are computed over)."""
    valid = "user_id IS NOT NULL AND purchase_time IS NOT NULL"
    ties = ("count(*) OVER (PARTITION BY user_id, purchase_time) "
            "- row_number() OVER (PARTITION BY user_id, purchase_time ORDER BY purchase_id)")
    return f"""
  SELECT {src}.*,
    (epoch_us(purchase_time) - epoch_us(signup_time)) / 1e6 AS time_since_signup,
    CAST(hour(purchase_time) AS INTEGER) AS hour_of_day,
    CAST(isodow(purchase_time) - 1 AS INTEGER) AS day_of_week,
    CASE WHEN {valid} THEN count(*) OVER (PARTITION BY user_id, purchase_time IS NULL ORDER BY epoch_us(purchase_time)
         RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW) - ({ties}) ELSE 0 END AS tx_count_user_id_1h,
    CASE WHEN {valid} THEN count(*) OVER (PARTITION BY user_id, purchase_time IS NULL ORDER BY epoch_us(purchase_time)
         RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW) - ({ties}) ELSE 0 END AS tx_count_user_id_24h,
    CASE WHEN device_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY device_id) END AS device_id_count,
    CASE WHEN ip_address IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY ip_address) END AS ip_address_count,
    CASE WHEN user_id IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY user_id) END AS user_total_transactions
  FROM {src}"""


ENRICHED_CTE = f"""{GEO_CTE},
enriched AS ({_features('geo')}
)"""

FEATURES_CTE = f"""{CLEAN_CTE},
feat AS ({_features('clean')}
)"""

COUNTRY_STATS_CTE = f"""{GEO_CTE},
stats AS (
  SELECT country, count(*) AS total_transactions, count(*) FILTER (WHERE class = 1) AS fraud_count,
         count(*) FILTER (WHERE class = 1) / count(*) AS fraud_rate
  FROM geo GROUP BY country
)"""

FEED_KEY = "feed_file, line_no, received_at"

FRAUD_COUNTRY_REPORT = f"""WITH {COUNTRY_STATS_CTE}
SELECT * FROM stats ORDER BY fraud_count DESC, country"""

CLEAN_STRIP = f"""SELECT purchase_id, {_strip('device_id')} AS device_id, {_strip('source')} AS source,
       {_strip('browser')} AS browser, {_strip('sex')} AS sex FROM purchases"""

CLEAN_EMPTY_TO_NULL = f"""SELECT {FEED_KEY}, """ + ", ".join(
    f"nullif({c}, '') AS {c}" for c in ["user_id", "signup_time", "purchase_time", "purchase_value", "device_id",
                                        "source", "browser", "sex", "age", "ip_address", "class"]) + " FROM purchase_feed"

_TS_RE = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$'"
_NUM_RE = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _ts(col: str) -> str:
    s = _strip(col)
    return f"CASE WHEN regexp_full_match({s}, {_TS_RE}) THEN TRY_CAST({s} AS TIMESTAMP) END"


def _num(col: str) -> str:
    s = _strip(col)
    return f"CASE WHEN regexp_full_match({s}, {_NUM_RE}) THEN TRY_CAST({s} AS DOUBLE) END"


CLEAN_COERCE_DATETIME = f"""SELECT {FEED_KEY}, {_ts('signup_time')} AS signup_time,
       {_ts('purchase_time')} AS purchase_time FROM purchase_feed"""

CLEAN_COERCE_NUMERIC = f"""SELECT {FEED_KEY}, {_num('purchase_value')} AS purchase_value, {_num('age')} AS age,
       {_num('ip_address')} AS ip_address FROM purchase_feed"""

CLEAN_DEDUPE = "SELECT DISTINCT * FROM purchases"

CLEAN_TRANSACTIONS = f"WITH {CLEAN_CTE} SELECT * FROM clean"

CONVERT_DTYPE = f"""SELECT {FEED_KEY}, CAST(trunc(coalesce({_num('age')}, 0)) AS BIGINT) AS age,
       CAST(trunc(coalesce({_num('purchase_value')}, 0)) AS BIGINT) AS purchase_value FROM purchase_feed"""

CLEAN_AUDIT = f"""WITH {CLEAN_CTE}, {RANGES_CTE},
m AS (
  SELECT
    (SELECT count(*) FROM purchases) AS rows_in,
    (SELECT count(*) FILTER (WHERE {_strip('device_id')} = '') + count(*) FILTER (WHERE {_strip('source')} = '')
          + count(*) FILTER (WHERE {_strip('browser')} = '') + count(*) FILTER (WHERE {_strip('sex')} = '')
     FROM purchases) AS empty_strings_replaced,
    (SELECT count(*) FILTER (WHERE isnan(purchase_value)) + count(*) FILTER (WHERE isnan(age))
          + count(*) FILTER (WHERE isnan(ip_address)) FROM purchases) AS nan_values_replaced,
    (SELECT count(*) FROM clean) AS rows_out,
    (SELECT count(*) FILTER (WHERE ip_address IS NULL OR ip_address < 0 OR ip_address > 4294967295) FROM clean)
      AS invalid_ip_rows,
    (SELECT count(*) FROM ip_ranges) AS ranges_in,
    (SELECT count(*) FROM ranges_trim WHERE NOT coalesce(
        lower_bound_ip_address IS NOT NULL AND upper_bound_ip_address IS NOT NULL
        AND NOT isnan(lower_bound_ip_address) AND NOT isnan(upper_bound_ip_address)
        AND lower_bound_ip_address >= 0 AND lower_bound_ip_address <= upper_bound_ip_address
        AND upper_bound_ip_address <= 4294967295, false)) AS invalid_ranges,
    (SELECT count(*) FROM ranges_clean) AS ranges_kept
)
SELECT metric, value FROM (
  SELECT 'rows_in' AS metric, rows_in AS value FROM m
  UNION ALL SELECT 'empty_strings_replaced', empty_strings_replaced FROM m
  UNION ALL SELECT 'nan_values_replaced', nan_values_replaced FROM m
  UNION ALL SELECT 'duplicates_removed', rows_in - rows_out FROM m
  UNION ALL SELECT 'rows_out', rows_out FROM m
  UNION ALL SELECT 'invalid_ip_rows', invalid_ip_rows FROM m
  UNION ALL SELECT 'ranges_in', ranges_in FROM m
  UNION ALL SELECT 'invalid_ranges', invalid_ranges FROM m
  UNION ALL SELECT 'duplicate_ranges', ranges_in - invalid_ranges - ranges_kept FROM m)"""

IP_RANGES_CLEAN = f"WITH {RANGES_CTE} SELECT * FROM ranges_clean"

IP_NORMALIZE = f"WITH {GEO_CTE} SELECT purchase_id, ip_address, ip_int FROM valid_ip"

IP_COUNTRY_JOIN = f"WITH {GEO_CTE} SELECT purchase_id, ip_address, country FROM geo"

IP_COVERAGE = f"""WITH {GEO_CTE}
SELECT count(*) AS total_rows, count(*) FILTER (WHERE country <> 'Unknown') AS known_rows,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE country <> 'Unknown') / count(*) END AS coverage_pct
FROM geo"""

TOP_COUNTRIES_BY_COUNT = f"""WITH {COUNTRY_STATS_CTE}
SELECT CAST(row_number() OVER (ORDER BY fraud_count DESC, country) AS INTEGER) AS rank, *
FROM stats ORDER BY fraud_count DESC, country LIMIT 15"""

TOP_COUNTRIES_BY_RATE = f"""WITH {COUNTRY_STATS_CTE}
SELECT CAST(row_number() OVER (ORDER BY fraud_rate DESC, country) AS INTEGER) AS rank, *
FROM stats WHERE total_transactions >= 100 ORDER BY fraud_rate DESC, country LIMIT 15"""

COUNTRY_OVERVIEW = f"""WITH {COUNTRY_STATS_CTE},
overall AS (SELECT 100.0 * count(*) FILTER (WHERE class = 1) / count(*) AS overall_fraud_pct FROM geo),
by_count AS (SELECT 'by_count' AS ranking, CAST(row_number() OVER (ORDER BY fraud_count DESC, country) AS INTEGER) AS rank,
                    country, total_transactions, fraud_count, 100 * fraud_rate AS fraud_pct FROM stats),
by_rate AS (SELECT 'by_rate' AS ranking, CAST(row_number() OVER (ORDER BY fraud_rate DESC, country) AS INTEGER) AS rank,
                   country, total_transactions, fraud_count, 100 * fraud_rate AS fraud_pct
            FROM stats WHERE total_transactions >= 100)
SELECT r.*, o.overall_fraud_pct FROM (
  SELECT * FROM by_count WHERE rank <= 10 UNION ALL SELECT * FROM by_rate WHERE rank <= 10) r, overall o"""

COUNTRY_VOLUME_SPLIT = f"""WITH {COUNTRY_STATS_CTE}
SELECT country, total_transactions - fraud_count AS legit_count, fraud_count
FROM stats ORDER BY fraud_count DESC, country LIMIT 20"""


def _class_distribution(src: str) -> str:
    return f"""WITH c AS (SELECT count(*) FILTER (WHERE class = 0) AS n0, count(*) FILTER (WHERE class = 1) AS n1,
                 count(*) AS n FROM {src})
SELECT 0 AS class, n0 AS count, 100.0 * n0 / n AS pct, CASE WHEN n1 > 0 THEN n0 / n1 END AS imbalance_ratio FROM c
UNION ALL
SELECT 1, n1, 100.0 * n1 / n, CASE WHEN n1 > 0 THEN n0 / n1 END FROM c"""


CLASS_DISTRIBUTION = f"WITH {CLEAN_CTE} " + _class_distribution("clean").replace("WITH c AS", ", c AS", 1)
CARD_CLASS_DISTRIBUTION = _class_distribution("card_payments")

NUMERIC_SUMMARY = f"""WITH {CLEAN_CTE},
long AS (SELECT 'purchase_value' AS "column", purchase_value AS v FROM clean
         UNION ALL SELECT 'age', age FROM clean)
SELECT "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM long GROUP BY "column" """


def _histogram(long_sql: str, group: str, bins: int) -> str:
    return f"""long AS ({long_sql}),
rng AS (SELECT {group}, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
               CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
        FROM long WHERE v IS NOT NULL GROUP BY {group}),
spine AS (SELECT {group}, lo, hi, CAST(b AS INTEGER) AS bin FROM rng, range({bins}) t(b)),
edges AS (SELECT *, lo + bin * (hi - lo) / {bins} AS bin_start, lo + (bin + 1) * (hi - lo) / {bins} AS bin_end FROM spine)
SELECT e.{group}, e.bin, e.bin_start, e.bin_end,
       (SELECT count(*) FROM long l WHERE l.{group} = e.{group} AND l.v IS NOT NULL
          AND l.v >= e.bin_start AND (l.v < e.bin_end OR (e.bin = {bins - 1} AND l.v <= e.hi))) AS count
FROM edges e"""


NUMERIC_HISTOGRAM = f"""WITH {CLEAN_CTE},
""" + _histogram("""SELECT 'purchase_value' AS "column", purchase_value AS v FROM clean
                    UNION ALL SELECT 'age', age FROM clean""", '"column"', 50)


def _box(src: str, col: str) -> str:
    return f"""vals AS (SELECT {col} AS v, CAST(class AS VARCHAR) AS c FROM {src} WHERE {col} IS NOT NULL),
tagged AS (SELECT v, 'all' AS "group" FROM vals UNION ALL SELECT v, c FROM vals),
q AS (SELECT "group", count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM tagged GROUP BY "group"),
w AS (SELECT q.*, q3 - q1 AS iqr,
        (SELECT min(v) FROM tagged t WHERE t."group" = q."group" AND v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
        (SELECT max(v) FROM tagged t WHERE t."group" = q."group" AND v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
      FROM q),
g AS (SELECT * FROM (VALUES ('all'), ('0'), ('1')) t("group"))
SELECT g."group", coalesce(w.n, 0) AS n, w.q1, w.median, w.q3, w.iqr, w.lower_whisker, w.upper_whisker,
       CASE WHEN w.n > 0 THEN (SELECT count(*) FROM tagged t WHERE t."group" = g."group"
            AND (t.v < w.lower_whisker OR t.v > w.upper_whisker)) END AS outliers
FROM g LEFT JOIN w ON g."group" = w."group" """


BOX_STATS = f"WITH {CLEAN_CTE}, " + _box("clean", "purchase_value")
CARD_AMOUNT_BY_CLASS = "WITH " + _box("card_payments", "amount")

DENSITY_BY_CLASS = f"""WITH {CLEAN_CTE},
vals AS (SELECT class, purchase_value AS v FROM clean WHERE purchase_value IS NOT NULL),
st AS (SELECT class, count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h, avg(v) AS mean, min(v) AS lo, max(v) AS hi
       FROM vals GROUP BY class HAVING count(*) >= 2),
grid AS (SELECT class, n, h, mean, CAST(p AS INTEGER) AS point,
                CASE WHEN p = 99 THEN hi + 2 * h ELSE (lo - 2 * h) + p * (((hi + 2 * h) - (lo - 2 * h)) / 99) END AS x
         FROM st, range(100) t(p) WHERE h > 0)
SELECT g.class, g.point, g.x,
       sum(exp(-pow(g.x - v.v, 2) / (2 * pow(g.h, 2)))) / (g.n * g.h * sqrt(2 * pi())) AS density, g.mean
FROM grid g JOIN vals v ON g.class = v.class GROUP BY g.class, g.point, g.x, g.n, g.h, g.mean"""

CATEGORY_TOP_VALUES = f"""WITH {CLEAN_CTE},
long AS (SELECT 'source' AS "column", source AS value FROM clean UNION ALL SELECT 'browser', browser FROM clean
         UNION ALL SELECT 'sex', sex FROM clean UNION ALL SELECT 'device_id', device_id FROM clean),
c AS (SELECT "column", value, count(*) AS count FROM long WHERE value IS NOT NULL GROUP BY ALL)
SELECT * FROM (SELECT "column", CAST(row_number() OVER (PARTITION BY "column" ORDER BY count DESC, value) AS INTEGER) AS rank,
                      value, count FROM c) WHERE rank <= 20"""

TIME_SINCE_SIGNUP = f"WITH {FEATURES_CTE} SELECT purchase_id, time_since_signup FROM feat"
CALENDAR_FEATURES = f"WITH {FEATURES_CTE} SELECT purchase_id, hour_of_day, day_of_week FROM feat"
VELOCITY_1H = f"WITH {FEATURES_CTE} SELECT purchase_id, tx_count_user_id_1h FROM feat"
VELOCITY_24H = f"WITH {FEATURES_CTE} SELECT purchase_id, tx_count_user_id_24h FROM feat"
IDENTITY_COUNTS = f"""WITH {FEATURES_CTE}
SELECT purchase_id, device_id_count, ip_address_count, user_total_transactions FROM feat"""
FRAUD_FEATURES = f"""WITH {FEATURES_CTE}
SELECT purchase_id, time_since_signup, hour_of_day, day_of_week, tx_count_user_id_1h, tx_count_user_id_24h,
       device_id_count, ip_address_count, user_total_transactions FROM feat"""

FRAUD_OVER_TIME = f"""WITH {CLEAN_CTE},
rows AS (SELECT CAST(purchase_time AS DATE) AS d, class FROM clean WHERE purchase_time IS NOT NULL),
lab AS (SELECT 'D' AS freq, d AS period, class FROM rows
        UNION ALL SELECT 'W', CAST(d + (7 - isodow(d)) * INTERVAL 1 DAY AS DATE), class FROM rows
        UNION ALL SELECT 'M', last_day(d), class FROM rows),
c AS (SELECT freq, period, count(*) AS transactions, count(*) FILTER (WHERE class = 1) AS fraud_count FROM lab GROUP BY ALL),
b AS (SELECT freq, min(period) AS a, max(period) AS z FROM c GROUP BY freq),
spine AS (
  SELECT 'D' AS freq, CAST(p AS DATE) AS period FROM b, generate_series(b.a, b.z, INTERVAL 1 DAY) t(p) WHERE freq = 'D'
  UNION ALL SELECT 'W', CAST(p AS DATE) FROM b, generate_series(b.a, b.z, INTERVAL 7 DAY) t(p) WHERE freq = 'W'
  UNION ALL SELECT 'M', last_day(CAST(p AS DATE)) FROM b, generate_series(date_trunc('month', b.a), b.z, INTERVAL 1 MONTH) t(p)
            WHERE freq = 'M')
SELECT s.freq, s.period, coalesce(c.transactions, 0) AS transactions, coalesce(c.fraud_count, 0) AS fraud_count,
       CASE WHEN coalesce(c.transactions, 0) > 0 THEN 100.0 * c.fraud_count / c.transactions END AS fraud_pct
FROM spine s LEFT JOIN c ON s.freq = c.freq AND s.period = c.period"""

FRAUD_BY_HOUR = f"""WITH {ENRICHED_CTE}
SELECT hour_of_day, count(*) AS transactions, count(*) FILTER (WHERE class = 1) AS fraud_count,
       100.0 * count(*) FILTER (WHERE class = 1) / count(*) AS fraud_pct
FROM enriched WHERE hour_of_day IS NOT NULL GROUP BY hour_of_day"""

FRAUD_BY_WEEKDAY = f"""WITH {ENRICHED_CTE},
names AS (SELECT * FROM (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'), (4, 'Friday'),
                                (5, 'Saturday'), (6, 'Sunday')) t(day_of_week, day_name)),
c AS (SELECT day_of_week, count(*) AS transactions, count(*) FILTER (WHERE class = 1) AS fraud_count
      FROM enriched WHERE day_of_week IS NOT NULL GROUP BY day_of_week)
SELECT CAST(n.day_of_week AS INTEGER) AS day_of_week, n.day_name, coalesce(c.transactions, 0) AS transactions,
       coalesce(c.fraud_count, 0) AS fraud_count,
       CASE WHEN coalesce(c.transactions, 0) > 0 THEN 100.0 * c.fraud_count / c.transactions END AS fraud_pct
FROM names n LEFT JOIN c ON n.day_of_week = c.day_of_week"""

# CSV keeps no difference between empty text and a missing value: both read back as null.
SCAN_CSV = """SELECT purchase_id, user_id, signup_time, purchase_time, purchase_value, nullif(device_id, '') AS device_id,
       nullif(source, '') AS source, nullif(browser, '') AS browser, nullif(sex, '') AS sex, age, ip_address, class
FROM purchases"""
SCAN_JSON = "SELECT * FROM purchases"
SCAN_PARQUET = "SELECT * FROM purchases"

SINK_CSV = "SELECT 'csv' AS format, count(*) AS rows_written FROM purchases"
SINK_JSON = "SELECT 'json' AS format, count(*) AS rows_written FROM purchases"
SINK_PARQUET = "SELECT 'parquet' AS format, count(*) AS rows_written FROM purchases"
HOUR_OF_DAY = f"WITH {FEATURES_CTE} SELECT purchase_id, hour_of_day FROM feat"
DAY_OF_WEEK = f"WITH {FEATURES_CTE} SELECT purchase_id, day_of_week FROM feat"
DEVICE_ID_COUNT = f"WITH {FEATURES_CTE} SELECT purchase_id, device_id_count FROM feat"
IP_ADDRESS_COUNT = f"WITH {FEATURES_CTE} SELECT purchase_id, ip_address_count FROM feat"
USER_TOTAL_TRANSACTIONS = f"WITH {FEATURES_CTE} SELECT purchase_id, user_total_transactions FROM feat"
COUNTRY_FRAUD_STATS = f"WITH {COUNTRY_STATS_CTE} SELECT * FROM stats"

# Frames that end one microsecond before a purchase hold the strictly earlier ones.
_EARLIER = "ORDER BY epoch_us(purchase_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
AMOUNT_AND_COUNTRY_RISK = f"""WITH {GEO_CTE},
known AS (
  SELECT purchase_id, purchase_value,
    sum(purchase_value) OVER (PARTITION BY user_id ORDER BY epoch_us(purchase_time)
                              RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW) AS amount,
    avg(purchase_value) OVER (PARTITION BY user_id {_EARLIER}) AS mean,
    count(*) OVER (PARTITION BY country {_EARLIER}) AS n,
    count(*) FILTER (WHERE class = 1) OVER (PARTITION BY country {_EARLIER}) AS frauds
  FROM geo WHERE purchase_time IS NOT NULL
)
SELECT g.purchase_id, amount AS user_amount_24h, mean AS user_amount_mean, k.purchase_value / nullif(mean, 0) AS amount_ratio,
       n AS country_transactions, frauds / nullif(n, 0) AS country_fraud_rate
FROM geo g LEFT JOIN known k ON g.purchase_id = k.purchase_id"""

_PARTS = ["elapsed_s", *[f"v{i}" for i in range(1, 29)], "amount"]
_PAYMENT = ", ".join(f"CASE WHEN NOT isnan({c}) THEN {c} END AS {c}" for c in _PARTS)
CARD_CLEAN_PAYMENTS = f"""WITH p AS (SELECT payment_id, {_PAYMENT}, class FROM card_payments)
SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY {', '.join(_PARTS)}, class ORDER BY payment_id) = 1"""
