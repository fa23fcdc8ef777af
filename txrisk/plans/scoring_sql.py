"""SQL specifications (DuckDB dialect) stating what the score-evaluation jobs return.

Views: ``model_scores``, ``model_registry``, ``model_runs``. Written for clarity:
areas under the ROC curve are counted over (positive, negative) pairs, and the
threshold sweep joins every score with every grid point.
"""

D = "CAST({} AS DOUBLE)"
START, STOP = D.format("0.01"), D.format("0.99")
THRESHOLD = f"CASE WHEN i = 199 THEN {STOP} ELSE i * (({STOP} - {START}) / 199) + {START} END"

COUNTS_CTE = """counts AS (
  SELECT run_id, model_name,
         count(*) FILTER (WHERE y_true <> 1 AND y_proba < 0.5) AS tn,
         count(*) FILTER (WHERE y_true <> 1 AND y_proba >= 0.5) AS fp,
         count(*) FILTER (WHERE y_true = 1 AND y_proba < 0.5) AS fn,
         count(*) FILTER (WHERE y_true = 1 AND y_proba >= 0.5) AS tp
  FROM model_scores GROUP BY run_id, model_name
),
rates AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
            CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall
  FROM counts
),
rates_f1 AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
  FROM rates
)"""

AREAS_CTE = """per AS (
  SELECT run_id, y_proba AS s, count(*) FILTER (WHERE y_true = 1) AS pos, count(*) FILTER (WHERE y_true <> 1) AS neg
  FROM model_scores GROUP BY run_id, y_proba
),
cum AS (
  SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg,
         sum(pos) OVER (PARTITION BY run_id) AS P, sum(neg) OVER (PARTITION BY run_id) AS N
  FROM per WINDOW w AS (PARTITION BY run_id ORDER BY s DESC ROWS UNBOUNDED PRECEDING)
),
ap AS (
  SELECT run_id, CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(pos * cum_pos / (cum_pos + cum_neg)) / max(P) ELSE 0.0 END
         AS auc_pr, max(P) AS P, max(N) AS N
  FROM cum GROUP BY run_id
),
pairs AS (
  SELECT a.run_id, count(*) FILTER (WHERE a.y_proba > b.y_proba) + 0.5 * count(*) FILTER (WHERE a.y_proba = b.y_proba)
           AS wins, count(*) AS n_pairs
  FROM model_scores a JOIN model_scores b ON a.run_id = b.run_id AND a.y_true = 1 AND b.y_true <> 1
  GROUP BY a.run_id
),
areas AS (
  SELECT ap.run_id, ap.auc_pr, coalesce(pairs.wins / pairs.n_pairs, 0.0) AS roc_auc, ap.P, ap.N
  FROM ap LEFT JOIN pairs ON ap.run_id = pairs.run_id
)"""

PREDICTION_FRAME = """SELECT run_id, model_name, purchase_id, y_true, y_proba,
       CAST(CASE WHEN y_proba >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS y_pred FROM model_scores"""

CONFUSION_COUNTS = f"WITH {COUNTS_CTE} SELECT * FROM counts"

CLASSIFICATION_METRICS = f"""WITH {COUNTS_CTE}, {AREAS_CTE}
SELECT r.run_id, r.model_name, r.precision, r.recall, r.f1, a.auc_pr, a.roc_auc
FROM rates_f1 r JOIN areas a ON r.run_id = a.run_id"""

AVERAGE_PRECISION = f"WITH {AREAS_CTE} SELECT run_id, auc_pr FROM areas"
ROC_AUC = f"WITH {AREAS_CTE} SELECT run_id, roc_auc FROM areas"

EXPECTED_LOSS = f"WITH {COUNTS_CTE} SELECT run_id, fp, fn, CAST(fp * 5 + fn * 15 AS DOUBLE) AS expected_loss FROM counts"

BUSINESS_SCORE = f"""WITH {COUNTS_CTE}
SELECT run_id, CASE WHEN tn + fp + fn + tp > 0 THEN 1 - (fp * 5 + fn * 15) / ((tn + fp + fn + tp) * 15.0) ELSE 0.0 END
       AS business_score FROM counts"""

SWEEP_CTE = f"""grid AS (SELECT CAST(i AS INTEGER) AS i, {THRESHOLD} AS threshold FROM range(200) t(i)),
sw AS (
  SELECT s.run_id, g.i, g.threshold,
         count(*) FILTER (WHERE y_true <> 1 AND y_proba < g.threshold) AS tn,
         count(*) FILTER (WHERE y_true <> 1 AND y_proba >= g.threshold) AS fp,
         count(*) FILTER (WHERE y_true = 1 AND y_proba < g.threshold) AS fn,
         count(*) FILTER (WHERE y_true = 1 AND y_proba >= g.threshold) AS tp
  FROM model_scores s, grid g GROUP BY s.run_id, g.i, g.threshold
),
sw_r AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
            CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall
  FROM sw
),
sweep AS (
  SELECT run_id, i, threshold, tn, fp, fn, tp, precision, recall,
         CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
         CAST(5 * fp + 15 * fn AS DOUBLE) AS expected_loss
  FROM sw_r
)"""

THRESHOLD_SWEEP = f"WITH {SWEEP_CTE} SELECT * FROM sweep"

BEST_THRESHOLD_METRIC = f"""WITH {SWEEP_CTE}
SELECT run_id, threshold, f1 AS score FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, i) AS rn FROM sweep) WHERE rn = 1"""

BEST_THRESHOLD_COST = f"""WITH {SWEEP_CTE}
SELECT run_id, threshold, expected_loss FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY expected_loss, i) AS rn FROM sweep) WHERE rn = 1"""

RISK_BANDS = """SELECT run_id, purchase_id, 100 * y_proba AS risk_pct,
       CASE WHEN y_proba < 0.4 THEN 'low' WHEN y_proba < 0.7 THEN 'medium' ELSE 'high' END AS risk_band,
       y_proba >= 0.5 AS high_risk FROM model_scores"""

CONFUSION_TABLE = f"""WITH {COUNTS_CTE},
cells AS (
  SELECT run_id, 'TN' AS cell, 0 AS actual, 0 AS predicted, tn AS count, tn + fp + fn + tp AS n FROM counts
  UNION ALL SELECT run_id, 'FP', 0, 1, fp, tn + fp + fn + tp FROM counts
  UNION ALL SELECT run_id, 'FN', 1, 0, fn, tn + fp + fn + tp FROM counts
  UNION ALL SELECT run_id, 'TP', 1, 1, tp, tn + fp + fn + tp FROM counts)
SELECT run_id, cell, CAST(actual AS INTEGER) AS actual, CAST(predicted AS INTEGER) AS predicted, count,
       100.0 * count / n AS pct FROM cells"""

PR_CURVE = f"""WITH {AREAS_CTE}
SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY s) - 1 AS INTEGER) AS point, s AS threshold,
       cum_pos / (cum_pos + cum_neg) AS precision, CASE WHEN P > 0 THEN cum_pos / P ELSE 1.0 END AS recall,
       P / (P + N) AS baseline
FROM cum
UNION ALL
SELECT run_id, CAST(count(*) AS INTEGER), NULL, 1.0, 0.0, max(P) / (max(P) + max(N)) FROM cum GROUP BY run_id"""

ROC_CURVE = f"""WITH {AREAS_CTE},
nb AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY s DESC) AS k, count(*) OVER (PARTITION BY run_id) AS d,
         lead(pos) OVER (PARTITION BY run_id ORDER BY s DESC) AS next_pos,
         lead(neg) OVER (PARTITION BY run_id ORDER BY s DESC) AS next_neg
  FROM cum
),
kept AS (SELECT * FROM nb WHERE k = 1 OR k = d OR pos <> next_pos OR neg <> next_neg)
SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY s DESC) AS INTEGER) AS point, s AS threshold,
       CASE WHEN N > 0 THEN cum_neg / N END AS fpr, CASE WHEN P > 0 THEN cum_pos / P END AS tpr
FROM kept
UNION ALL
SELECT run_id, 0, NULL, CASE WHEN max(N) > 0 THEN 0.0 END, CASE WHEN max(P) > 0 THEN 0.0 END FROM cum GROUP BY run_id"""

CLASSIFICATION_REPORT = f"""WITH {COUNTS_CTE},
c AS (
  SELECT run_id, tn, fp, fn, tp, tn + fp + fn + tp AS n,
         CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0.0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS r0,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS r1
  FROM counts
),
f AS (
  SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0.0 END AS f0,
            CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0.0 END AS f1, (tn + tp) / n AS acc
  FROM c
)
SELECT run_id, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, tn + fp AS support FROM f
UNION ALL SELECT run_id, '1', p1, r1, f1, tp + fn FROM f
UNION ALL SELECT run_id, 'accuracy', acc, acc, acc, n FROM f
UNION ALL SELECT run_id, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT run_id, 'weighted avg', (p0 * (tn + fp) + p1 * (tp + fn)) / n, (r0 * (tn + fp) + r1 * (tp + fn)) / n,
                 (f0 * (tn + fp) + f1 * (tp + fn)) / n, n FROM f"""

OVERVIEW_KPIS = f"""WITH {AREAS_CTE}
SELECT s.run_id, count(*) AS rows, count(*) FILTER (WHERE y_proba >= 0.5) AS flagged,
       count(*) FILTER (WHERE y_proba >= 0.5) / count(*) AS flagged_rate,
       max(CASE WHEN a.P > 0 AND a.N > 0 THEN a.roc_auc END) AS roc_auc
FROM model_scores s JOIN areas a ON s.run_id = a.run_id GROUP BY s.run_id"""

SCORE_HISTOGRAM = """WITH rng AS (
  SELECT run_id, CASE WHEN min(y_proba) = max(y_proba) THEN min(y_proba) - 0.5 ELSE min(y_proba) END AS lo,
         CASE WHEN min(y_proba) = max(y_proba) THEN max(y_proba) + 0.5 ELSE max(y_proba) END AS hi
  FROM model_scores GROUP BY run_id),
edges AS (SELECT run_id, lo, hi, CAST(b AS INTEGER) AS bin, lo + b * (hi - lo) / 40 AS bin_start,
                 lo + (b + 1) * (hi - lo) / 40 AS bin_end FROM rng, range(40) t(b))
SELECT e.run_id, e.bin, e.bin_start, e.bin_end,
       (SELECT count(*) FROM model_scores s WHERE s.run_id = e.run_id AND s.y_proba >= e.bin_start
          AND (s.y_proba < e.bin_end OR (e.bin = 39 AND s.y_proba <= e.hi))) AS count
FROM edges e"""

ERROR_CASES = """SELECT run_id, "case", purchase_id, y_true, y_proba FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, "case" ORDER BY purchase_id) AS rn FROM (
    SELECT *, CASE WHEN y_true = 1 AND y_proba >= 0.5 THEN 'true_positive'
                   WHEN y_true <> 1 AND y_proba >= 0.5 THEN 'false_positive'
                   WHEN y_true = 1 AND y_proba < 0.5 THEN 'false_negative' END AS "case"
    FROM model_scores)
  WHERE "case" IS NOT NULL) WHERE rn = 1"""

TOTALS_CTE = f"""{COUNTS_CTE}, {AREAS_CTE},
totals AS (
  SELECT r.run_id, r.model_name,
         0.35 * r.precision + 0.25 * r.recall + 0.30 * a.auc_pr + 0.10 * r.f1 AS performance_score,
         CASE WHEN tn + fp + fn + tp > 0 THEN 1 - (fp * 5 + fn * 15) / ((tn + fp + fn + tp) * 15.0) ELSE 0.0 END
           AS cost_score
  FROM rates_f1 r JOIN areas a ON r.run_id = a.run_id
),
board AS (
  SELECT CAST(row_number() OVER (ORDER BY performance_score + cost_score DESC, run_id) AS INTEGER) AS rank,
         run_id, model_name, performance_score, cost_score, performance_score + cost_score AS total_score
  FROM totals
)"""

TOTAL_SCORE = f"WITH {TOTALS_CTE} SELECT run_id, model_name, performance_score, cost_score, total_score FROM board"

COMPARE_MODELS = CLASSIFICATION_METRICS + " ORDER BY a.auc_pr DESC, r.run_id"

SCORE_MODELS = f"WITH {TOTALS_CTE} SELECT * FROM board ORDER BY rank"

SELECT_BEST_MODEL = f"""WITH {TOTALS_CTE}
SELECT run_id, model_name, total_score,
       'Selected ''' || model_name || ''' because it achieved the highest total_score (' || printf('%.4f', total_score)
       || ') under the ''ecommerce'' business profile.' AS reason
FROM board WHERE rank = 1"""

REGISTRY_CTE = """cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY registered_name, version
             ORDER BY changed_at DESC, list_position(['None', 'Staging', 'Production', 'Archived'], stage) DESC) AS rn
    FROM model_registry) WHERE rn = 1
),
cur_runs AS (
  SELECT c.registered_name, c.version, c.run_id, r.model_name, c.stage, c.changed_at
  FROM cur c LEFT JOIN model_runs r ON c.run_id = r.run_id
),
champ AS (
  SELECT registered_name, version FROM (
    SELECT *, row_number() OVER (PARTITION BY registered_name ORDER BY changed_at DESC, version DESC) AS rn
    FROM cur_runs WHERE stage = 'Production') WHERE rn = 1
),
stages AS (
  SELECT c.*, ch.version IS NOT NULL AS is_champion
  FROM cur_runs c LEFT JOIN champ ch ON c.registered_name = ch.registered_name AND c.version = ch.version
)"""

REGISTRY_CURRENT_STAGES = f"WITH {REGISTRY_CTE} SELECT * FROM stages"

PROMOTION_DECISION = f"""WITH {TOTALS_CTE}, {REGISTRY_CTE},
best AS (SELECT run_id, total_score FROM board WHERE rank = 1),
ch AS (
  SELECT s.version, s.run_id, b.total_score FROM stages s LEFT JOIN board b ON s.run_id = b.run_id
  WHERE s.registered_name = 'fraud_ecommerce' AND s.is_champion
)
SELECT 'fraud_ecommerce' AS registered_name, best.run_id AS challenger_run_id, best.total_score AS challenger_score,
       ch.version AS champion_version, ch.run_id AS champion_run_id, ch.total_score AS champion_score,
       ch.version IS NULL OR best.total_score > coalesce(ch.total_score, '-inf'::DOUBLE) + 0.03 AS promote,
       CASE WHEN ch.version IS NULL THEN 'No Production model found. Promoted first model.'
            WHEN best.total_score > coalesce(ch.total_score, '-inf'::DOUBLE) + 0.03
              THEN 'New model outperformed Production. Promotion completed.'
            ELSE 'New model did not outperform Production. No promotion.' END AS message
FROM best LEFT JOIN ch ON true"""

CV_SUMMARY = """WITH rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY search_id, candidate, fold) AS rn FROM tuning_scores) WHERE rn = 1
),
per AS (
  SELECT search_id, candidate, any_value(model_name) AS model_name, any_value(params) AS params, count(*) AS folds,
         CASE WHEN count(*) FILTER (WHERE test_score IS NULL OR isnan(test_score)) = 0 THEN avg(test_score) END
           AS mean_test_score,
         CASE WHEN count(*) FILTER (WHERE test_score IS NULL OR isnan(test_score)) = 0 THEN stddev_pop(test_score) END
           AS std_test_score,
         CASE WHEN count(*) FILTER (WHERE train_score IS NULL OR isnan(train_score)) = 0 THEN avg(train_score) END
           AS mean_train_score
  FROM rows GROUP BY search_id, candidate
)
SELECT *, rank_test_score = 1 AS is_best FROM (
  SELECT *, CAST(CASE WHEN mean_test_score IS NULL
                      THEN count(mean_test_score) OVER (PARTITION BY search_id) + 1
                      ELSE rank() OVER (PARTITION BY search_id ORDER BY mean_test_score DESC NULLS LAST) END
                 AS INTEGER) AS rank_test_score
  FROM per)"""
