"""SQL specifications (DuckDB dialect) stating what the tree-scoring and explanation jobs return.

Views: ``purchases``, ``tree_nodes``. Scoring walks each tree with a recursive query.
Shapley values use the definition directly: every leaf's root path is turned, for
each of the 16 feature subsets S, into a box over the features in S and a constant
weight (the product of cover shares at splits on other features), so v(S) for a row
is the weighted sum of the leaves whose boxes hold the row.
"""

from .reports_sql import CLEAN_CTE

FEATURE_INDEX = "CASE f WHEN 'purchase_value' THEN 0 WHEN 'age' THEN 1 WHEN 'hour_of_day' THEN 2 ELSE 3 END"

FEAT_CTE = f"""{CLEAN_CTE},
feat AS (
  SELECT purchase_id, purchase_value, age, CAST(hour(purchase_time) AS DOUBLE) AS hour_of_day,
         (epoch_us(purchase_time) - epoch_us(signup_time)) / 1e6 AS time_since_signup
  FROM clean
)"""

NODES_CTE = """nodes AS (SELECT DISTINCT * FROM tree_nodes),
inner_nodes AS (
  SELECT n.*, l.cover AS cover_left, r.cover AS cover_right
  FROM nodes n JOIN nodes l ON l.model_name = n.model_name AND l.tree_id = n.tree_id AND l.node_id = n.left_child
               JOIN nodes r ON r.model_name = n.model_name AND r.tree_id = n.tree_id AND r.node_id = n.right_child
  WHERE n.feature IN ('purchase_value', 'age', 'hour_of_day', 'time_since_signup') AND n.split_value IS NOT NULL
    AND n.left_child <> n.node_id AND n.right_child <> n.node_id
),
leaf_nodes AS (
  SELECT n.model_name, n.tree_id, n.node_id, coalesce(n.leaf_value, 0.0) AS leaf_value
  FROM nodes n ANTI JOIN inner_nodes i ON i.model_name = n.model_name AND i.tree_id = n.tree_id AND i.node_id = n.node_id
),
weights AS (
  SELECT model_name, tree_id, CASE WHEN model_name LIKE 'gbt%' THEN 2 * tree_weight
                                   ELSE tree_weight / sum(tree_weight) OVER (PARTITION BY model_name) END AS scale
  FROM (SELECT DISTINCT model_name, tree_id, tree_weight FROM nodes WHERE node_id = 0)
)"""

TREES_CTE = f"{FEAT_CTE},\n{NODES_CTE}"

WALK_CTE = """walk AS (
  SELECT f.purchase_id, n.model_name, n.tree_id, n.node_id FROM feat f, nodes n WHERE n.node_id = 0
  UNION ALL
  SELECT w.purchase_id, w.model_name, w.tree_id,
         CASE WHEN (CASE i.feature WHEN 'purchase_value' THEN f.purchase_value WHEN 'age' THEN f.age
                                   WHEN 'hour_of_day' THEN f.hour_of_day WHEN 'time_since_signup' THEN f.time_since_signup
                                   END) <= i.split_value
              THEN i.left_child ELSE i.right_child END
  FROM walk w JOIN inner_nodes i ON i.model_name = w.model_name AND i.tree_id = w.tree_id AND i.node_id = w.node_id
              JOIN feat f ON f.purchase_id = w.purchase_id
),
scored AS (
  SELECT w.model_name, w.purchase_id, sum(wt.scale * n.leaf_value) AS raw_output
  FROM walk w JOIN leaf_nodes n ON n.model_name = w.model_name AND n.tree_id = w.tree_id AND n.node_id = w.node_id
              JOIN weights wt ON wt.model_name = w.model_name AND wt.tree_id = w.tree_id
  GROUP BY w.model_name, w.purchase_id
)"""

SCORE_CTE = f"{TREES_CTE},\n{WALK_CTE}"

SCORE_WITH_TREES = f"""WITH RECURSIVE {SCORE_CTE}
SELECT model_name, purchase_id, raw_output,
       CASE WHEN model_name LIKE 'gbt%' THEN 1 / (1 + exp(-raw_output)) ELSE raw_output END AS fraud_probability
FROM scored"""

SHAP_CTE = f"""{TREES_CTE},
paths AS (
  SELECT model_name, tree_id, node_id,
         [{{'f': NULL::VARCHAR, 's': NULL::DOUBLE, 'd': NULL::INTEGER, 'r': 1.0::DOUBLE}}] AS path
  FROM nodes WHERE node_id = 0
  UNION ALL
  SELECT i.model_name, i.tree_id, CASE WHEN side = 0 THEN i.left_child ELSE i.right_child END,
         list_append(p.path, {{'f': i.feature, 's': i.split_value, 'd': side,
                               'r': CASE WHEN i.cover_left + i.cover_right = 0 THEN 0.5
                                         ELSE CASE WHEN side = 0 THEN i.cover_left ELSE i.cover_right END
                                              / (i.cover_left + i.cover_right) END}})
  FROM paths p JOIN inner_nodes i ON i.model_name = p.model_name AND i.tree_id = p.tree_id AND i.node_id = p.node_id,
       (VALUES (0), (1)) t(side)
),
leaves AS (
  SELECT p.model_name, p.tree_id, p.node_id, p.path, n.leaf_value * wt.scale AS value
  FROM paths p JOIN leaf_nodes n ON n.model_name = p.model_name AND n.tree_id = p.tree_id AND n.node_id = p.node_id
               JOIN weights wt ON wt.model_name = p.model_name AND wt.tree_id = p.tree_id
),
elements AS (
  SELECT model_name, tree_id, node_id, value, e.f AS f, e.s AS s, e.d AS d, e.r AS r
  FROM (SELECT *, unnest(path) AS e FROM leaves)
),
masked AS (
  SELECT el.*, m.mask, f IS NOT NULL AND ((m.mask >> ({FEATURE_INDEX})) & 1) = 1 AS known
  FROM elements el, (SELECT CAST(range AS INTEGER) AS mask FROM range(16)) m
),
boxes AS (
  SELECT model_name, tree_id, node_id, mask, any_value(value) AS value,
         product(CASE WHEN known THEN 1.0 ELSE r END) AS share,
         min(s) FILTER (WHERE known AND d = 0 AND f = 'purchase_value') AS hi0,
         max(s) FILTER (WHERE known AND d = 1 AND f = 'purchase_value') AS lo0,
         min(s) FILTER (WHERE known AND d = 0 AND f = 'age') AS hi1,
         max(s) FILTER (WHERE known AND d = 1 AND f = 'age') AS lo1,
         min(s) FILTER (WHERE known AND d = 0 AND f = 'hour_of_day') AS hi2,
         max(s) FILTER (WHERE known AND d = 1 AND f = 'hour_of_day') AS lo2,
         min(s) FILTER (WHERE known AND d = 0 AND f = 'time_since_signup') AS hi3,
         max(s) FILTER (WHERE known AND d = 1 AND f = 'time_since_signup') AS lo3
  FROM masked GROUP BY model_name, tree_id, node_id, mask
),
v AS (
  SELECT f.purchase_id, b.model_name, b.mask, sum(b.value * b.share) AS v
  FROM feat f JOIN boxes b ON
       (b.hi0 IS NULL OR f.purchase_value <= b.hi0) AND (b.lo0 IS NULL OR f.purchase_value IS NULL OR f.purchase_value > b.lo0)
   AND (b.hi1 IS NULL OR f.age <= b.hi1) AND (b.lo1 IS NULL OR f.age IS NULL OR f.age > b.lo1)
   AND (b.hi2 IS NULL OR f.hour_of_day <= b.hi2) AND (b.lo2 IS NULL OR f.hour_of_day IS NULL OR f.hour_of_day > b.lo2)
   AND (b.hi3 IS NULL OR f.time_since_signup <= b.hi3)
   AND (b.lo3 IS NULL OR f.time_since_signup IS NULL OR f.time_since_signup > b.lo3)
  GROUP BY f.purchase_id, b.model_name, b.mask
),
fnames AS (SELECT * FROM (VALUES (0, 'purchase_value'), (1, 'age'), (2, 'hour_of_day'), (3, 'time_since_signup')) t(j, feature)),
phi AS (
  SELECT a.purchase_id, a.model_name, fn.feature,
         sum(CASE bit_count(a.mask) WHEN 0 THEN 0.25 WHEN 3 THEN 0.25 ELSE 1.0 / 12 END * (b.v - a.v)) AS shap_value
  FROM v a JOIN fnames fn ON ((a.mask >> fn.j) & 1) = 0
           JOIN v b ON b.purchase_id = a.purchase_id AND b.model_name = a.model_name AND b.mask = (a.mask | (1 << fn.j))
  GROUP BY a.purchase_id, a.model_name, fn.feature
),
shap AS (
  SELECT p.model_name, p.purchase_id, p.feature,
         CASE p.feature WHEN 'purchase_value' THEN f.purchase_value WHEN 'age' THEN f.age
                        WHEN 'hour_of_day' THEN f.hour_of_day ELSE f.time_since_signup END AS feature_value,
         p.shap_value, base.v AS base_value
  FROM phi p JOIN feat f ON f.purchase_id = p.purchase_id
             JOIN v base ON base.purchase_id = p.purchase_id AND base.model_name = p.model_name AND base.mask = 0
)"""

SHAP_VALUES = f"WITH RECURSIVE {SHAP_CTE} SELECT * FROM shap"

SHAP_IMPORTANCE = f"""WITH RECURSIVE {SHAP_CTE},
imp AS (SELECT model_name, feature, avg(abs(shap_value)) AS shap_importance FROM shap GROUP BY ALL)
SELECT model_name, CAST(rank AS INTEGER) AS rank, feature, shap_importance FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY shap_importance DESC, feature) AS rank FROM imp)
WHERE rank <= 10"""

SHAP_TOP_FACTORS = f"""WITH RECURSIVE {SHAP_CTE},
top AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_name, purchase_id ORDER BY abs(shap_value) DESC, feature)
                           AS k FROM shap) WHERE k <= 10
)
SELECT model_name, purchase_id,
       CAST(row_number() OVER (PARTITION BY model_name, purchase_id ORDER BY shap_value DESC, feature) AS INTEGER)
         AS position, feature, feature_value, shap_value, shap_value > 0 AS towards_fraud
FROM top"""

SHAP_WATERFALL = f"""WITH RECURSIVE {SHAP_CTE},
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY model_name, purchase_id ORDER BY abs(shap_value) DESC, feature) AS step
  FROM shap
)
SELECT model_name, purchase_id, CAST(step AS INTEGER) AS step, feature, feature_value, shap_value AS contribution,
       base_value + sum(shap_value) OVER (PARTITION BY model_name, purchase_id ORDER BY step
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative
FROM ordered
UNION ALL
SELECT DISTINCT model_name, purchase_id, 0, NULL, NULL, base_value, base_value FROM shap"""

SHAP_SUMMARY = f"""WITH RECURSIVE {SHAP_CTE},
s AS (
  SELECT model_name, feature, avg(abs(shap_value)) AS mean_abs, quantile_cont(shap_value, 0.05) AS p05,
         quantile_cont(shap_value, 0.5) AS p50, quantile_cont(shap_value, 0.95) AS p95,
         corr(feature_value, shap_value) AS c
  FROM shap GROUP BY ALL
)
SELECT model_name, feature, mean_abs, p05, p50, p95, CASE WHEN isnan(c) THEN NULL ELSE c END AS corr FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY mean_abs DESC, feature) AS k FROM s) WHERE k <= 10"""

SCORE_AND_EXPLAIN = f"""WITH RECURSIVE {SHAP_CTE},
top AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY abs(shap_value) DESC, feature) AS k
                 FROM shap WHERE model_name = 'gbt_small') WHERE k = 1
),
raw AS (SELECT purchase_id, any_value(base_value) + sum(shap_value) AS m2 FROM shap WHERE model_name = 'gbt_small' GROUP BY purchase_id)
SELECT t.purchase_id, 1 / (1 + exp(-r.m2)) AS fraud_probability,
       CAST(CASE WHEN 1 / (1 + exp(-r.m2)) >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS y_pred,
       t.feature AS top_feature, t.shap_value AS top_contribution
FROM top t JOIN raw r ON r.purchase_id = t.purchase_id"""
