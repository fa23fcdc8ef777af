"""Evaluation of scored predictions: confusion counts, metrics, curves and threshold search.

Every operator reads a prediction table (label, score) and takes group keys, so one
job evaluates all model runs or folds at once. Curves and areas are computed from a
table of distinct scores per group with running sums in descending score order;
the running sums are split by score bucket (see ``ranking``) so that no single task
has to hold a whole model run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .profiling import equal_width_histogram
from .ranking import ROWS_PER_BUCKET, next_values, running_sum, with_quantile_bucket

GROUP = ("run_id", "model_name")
# Profile presets: (false-positive cost, false-negative cost) and metric weights.
PROFILES = {
    "ecommerce": {"costs": (5.0, 15.0), "weights": {"precision": 0.35, "recall": 0.25, "auc_pr": 0.30, "f1": 0.10},
                  "threshold": "metric", "margin": 0.03},
    "credit_card": {"costs": (1.0, 25.0), "weights": {"precision": 0.15, "recall": 0.45, "auc_pr": 0.30, "f1": 0.10},
                    "threshold": "cost", "margin": 0.02},
}


def _ratio(num, den):
    """``num / den`` as a double, 0.0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den), F.lit(0.0))


def _f1(p, r):
    return F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))


def add_prediction(df: DataFrame, threshold: float = 0.5, proba_col: str = "y_proba", out_col: str = "y_pred") -> DataFrame:
    """``y_pred`` = 1 when the score is at or above the threshold, else 0."""
    return df.withColumn(out_col, (F.col(proba_col) >= F.lit(float(threshold))).cast("int"))


def confusion_counts(df: DataFrame, group_cols=GROUP, threshold: float = 0.5, true_col: str = "y_true",
                     proba_col: str = "y_proba") -> DataFrame:
    """``tn, fp, fn, tp`` per group at the threshold (score >= threshold is flagged)."""
    flag = F.col(proba_col) >= F.lit(float(threshold))
    pos = F.col(true_col) == 1
    return df.groupBy(*group_cols).agg(
        F.count_if(~pos & ~flag).alias("tn"), F.count_if(~pos & flag).alias("fp"),
        F.count_if(pos & ~flag).alias("fn"), F.count_if(pos & flag).alias("tp"))


def with_rates(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1 (each 0 on a zero denominator) to confusion counts."""
    p = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return counts.withColumn("precision", p).withColumn("recall", r).withColumn("f1", _f1(F.col("precision"), F.col("recall")))


def score_table(df: DataFrame, group_cols=GROUP, true_col: str = "y_true", proba_col: str = "y_proba",
                rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """One row per group and distinct score with positives, negatives and running totals.

    ``cum_pos``, ``cum_neg`` and ``cum_one`` count positives, negatives and distinct
    scores at or above the score; ``tot_pos``, ``tot_neg`` and ``n_scores`` are the group's totals.
    Running totals are split by quantiles of the distinct scores (``_qb``), so scores
    crowded in a narrow range still spread over many tasks.
    """
    g = list(group_cols)
    per = df.groupBy(*g, F.col(proba_col).alias("score")).agg(
        F.count_if(F.col(true_col) == 1).alias("pos"), F.count_if(F.col(true_col) != 1).alias("neg"))
    per = with_quantile_bucket(per.withColumn("one", F.lit(1)).withColumn("_desc", -F.col("score")), "_desc", rows_per_bucket)
    cum = running_sum(per, g, "_desc", ["pos", "neg", "one"], F.when(F.col("score").isNotNull(), F.col("_qb")))
    totals = per.groupBy(*g).agg(F.sum("pos").alias("tot_pos"), F.sum("neg").alias("tot_neg"), F.count(F.lit(1)).alias("n_scores"))
    return cum.join(totals, g) if g else cum.crossJoin(totals)


def average_precision(df: DataFrame, group_cols=GROUP, **kw) -> DataFrame:
    """Average precision per group: sum over distinct scores of recall step times precision; 0.0 for one class."""
    t = score_table(df, group_cols, **kw)
    term = F.col("pos") * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    agg = t.groupBy(*group_cols).agg(F.sum(term).alias("_s"), F.first("tot_pos").alias("P"), F.first("tot_neg").alias("N"))
    return agg.select(*group_cols, F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_s") / F.col("P"))
                      .otherwise(F.lit(0.0)).alias("auc_pr"))


def roc_auc(df: DataFrame, group_cols=GROUP, **kw) -> DataFrame:
    """Area under the ROC curve per group, ties counting half; 0.0 for one class."""
    t = score_table(df, group_cols, **kw)
    term = F.col("neg") * (F.col("cum_pos") - 0.5 * F.col("pos"))
    agg = t.groupBy(*group_cols).agg(F.sum(term).alias("_s"), F.first("tot_pos").alias("P"), F.first("tot_neg").alias("N"))
    return agg.select(*group_cols, F.when((F.col("P") > 0) & (F.col("N") > 0),
                                          F.col("_s") / (F.col("P").cast("double") * F.col("N")))
                      .otherwise(F.lit(0.0)).alias("roc_auc"))


def areas(df: DataFrame, group_cols=GROUP, **kw) -> DataFrame:
    """Average precision and ROC AUC per group from one score table (``P`` and ``N`` kept)."""
    t = score_table(df, group_cols, **kw)
    ap = F.sum(F.col("pos") * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg")))
    auc = F.sum(F.col("neg") * (F.col("cum_pos") - 0.5 * F.col("pos")))
    agg = t.groupBy(*group_cols).agg(ap.alias("_ap"), auc.alias("_auc"), F.first("tot_pos").alias("P"), F.first("tot_neg").alias("N"))
    both = (F.col("P") > 0) & (F.col("N") > 0)
    return agg.select(*group_cols, "P", "N",
                      F.when(both, F.col("_ap") / F.col("P")).otherwise(F.lit(0.0)).alias("auc_pr"),
                      F.when(both, F.col("_auc") / (F.col("P").cast("double") * F.col("N"))).otherwise(F.lit(0.0)).alias("roc_auc"))


def classification_metrics(df: DataFrame, group_cols=GROUP, threshold: float = 0.5, **kw) -> DataFrame:
    """Precision, recall, F1 at the threshold, and average precision and ROC AUC, per group."""
    rates = with_rates(confusion_counts(df, group_cols, threshold, **kw))
    out = rates.join(areas(df, group_cols, **kw), list(group_cols))
    return out.select(*group_cols, "precision", "recall", "f1", "auc_pr", "roc_auc")


def expected_loss(counts: DataFrame, fp_cost: float, fn_cost: float) -> DataFrame:
    """Add ``expected_loss = fp * fp_cost + fn * fn_cost`` (a total) to confusion counts."""
    return counts.withColumn("expected_loss", F.col("fp") * float(fp_cost) + F.col("fn") * float(fn_cost))


def business_score_column(fn_cost: float):
    """``1 - loss / (rows * fn_cost)``; 0.0 when there are no rows or the cost is 0. Not clamped."""
    n = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    if float(fn_cost) == 0.0:
        return F.lit(0.0)
    return F.when(n > 0, 1.0 - F.col("expected_loss") / (n * float(fn_cost))).otherwise(F.lit(0.0))


def grid_threshold(i, steps: int = 200, start: float = 0.01, stop: float = 0.99):
    """The i-th of ``steps`` evenly spaced thresholds: ``i * step + start``, the last exactly ``stop``."""
    step = (stop - start) / (steps - 1)
    i = F.col(i) if isinstance(i, str) else i
    return F.when(i == steps - 1, F.lit(float(stop))).otherwise(i.cast("double") * F.lit(step) + F.lit(float(start)))


def grid_index(score, steps: int = 200, start: float = 0.01, stop: float = 0.99):
    """The largest grid index whose threshold is at or below the score (-1 below the first).

    Estimated arithmetically, then corrected against the exact neighbouring thresholds.
    """
    step = (stop - start) / (steps - 1)
    s = F.col(score) if isinstance(score, str) else score
    est = F.least(F.greatest(F.floor((s - F.lit(start)) / F.lit(step)), F.lit(-1)), F.lit(steps - 1)).cast("int")
    return (F.when((est < steps - 1) & (grid_threshold(est + 1, steps, start, stop) <= s), est + 1)
            .when((est >= 0) & (grid_threshold(est, steps, start, stop) > s), est - 1)
            .otherwise(est))


def threshold_sweep(df: DataFrame, group_cols=GROUP, steps: int = 200, fp_cost: float = 5.0, fn_cost: float = 15.0,
                    true_col: str = "y_true", proba_col: str = "y_proba") -> DataFrame:
    """Confusion counts, rates and loss at every grid threshold, one row per group and index.

    Each distinct score is placed once at its grid index; counts at threshold i are the
    totals of indices >= i, a running sum over at most ``steps`` rows per group.
    """
    g = list(group_cols)
    per = df.groupBy(*g, F.col(proba_col).alias("score")).agg(
        F.count_if(F.col(true_col) == 1).alias("pos"), F.count_if(F.col(true_col) != 1).alias("neg"))
    by_idx = per.groupBy(*g, grid_index(F.col("score"), steps).alias("i")).agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    totals = by_idx.groupBy(*g).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    spine = totals.crossJoin(F.broadcast(df.sparkSession.range(steps).select(F.col("id").cast("int").alias("i"))))
    w = Window.partitionBy(*g).orderBy(F.desc("i")).rowsBetween(Window.unboundedPreceding, 0)
    cum = (spine.join(by_idx, [*g, "i"], "left")
           .select(*g, "i", "P", "N", F.sum(F.coalesce("pos", F.lit(0))).over(w).alias("tp"),
                   F.sum(F.coalesce("neg", F.lit(0))).over(w).alias("fp")))
    counts = cum.select(*g, "i", grid_threshold("i", steps).alias("threshold"),
                        (F.col("N") - F.col("fp")).alias("tn"), F.col("fp").cast("bigint").alias("fp"),
                        (F.col("P") - F.col("tp")).alias("fn"), F.col("tp").cast("bigint").alias("tp"))
    counts = counts.select(*g, "i", "threshold", *[F.col(c).cast("bigint").alias(c) for c in ("tn", "fp", "fn", "tp")])
    return expected_loss(with_rates(counts), fp_cost, fn_cost)


def best_threshold_metric(sweep: DataFrame, group_cols=GROUP, metric: str = "f1") -> DataFrame:
    """Per group the grid threshold with the greatest metric (precision, recall, else F1); lowest wins ties."""
    m = metric if metric in ("precision", "recall") else "f1"
    w = Window.partitionBy(*group_cols).orderBy(F.desc(m), F.asc("i"))
    return sweep.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        *group_cols, "threshold", F.col(m).alias("score"))


def best_threshold_cost(sweep: DataFrame, group_cols=GROUP) -> DataFrame:
    """Per group the grid threshold with the smallest expected loss; lowest wins ties."""
    w = Window.partitionBy(*group_cols).orderBy(F.asc("expected_loss"), F.asc("i"))
    return sweep.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(*group_cols, "threshold", "expected_loss")


def pr_curve(df: DataFrame, group_cols=GROUP, **kw) -> DataFrame:
    """Precision-recall points per distinct score, plus the end point (recall 0, precision 1)."""
    g = list(group_cols)
    t = score_table(df, g, **kw)
    P, N = F.col("tot_pos"), F.col("tot_neg")
    recall = F.when(P > 0, F.col("cum_pos") / P).otherwise(F.lit(1.0))
    baseline = P / (P + N)
    pts = t.select(*g, (F.col("n_scores") - F.col("cum_one")).cast("int").alias("point"), F.col("score").alias("threshold"),
                   (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
                   recall.alias("recall"), baseline.alias("baseline"))
    ends = t.groupBy(*g).agg(F.first("n_scores").alias("n_scores"), F.first("tot_pos").alias("tot_pos"),
                             F.first("tot_neg").alias("tot_neg")).select(
        *g, F.col("n_scores").cast("int").alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"), baseline.alias("baseline"))
    return pts.unionByName(ends)


def roc_curve(df: DataFrame, group_cols=GROUP, **kw) -> DataFrame:
    """ROC points from the origin over distinct scores, collinear intermediate points dropped."""
    g = list(group_cols)
    t = score_table(df, g, **kw)
    bucket = F.col("_qb")
    t = next_values(t, g, "_desc", ["pos", "neg"], bucket)
    first, last = F.col("cum_one") == 1, F.col("cum_one") == F.col("n_scores")
    keep = first | last | (F.col("pos") != F.col("next_pos")) | (F.col("neg") != F.col("next_neg"))
    kept = t.where(keep).withColumn("k", F.lit(1))
    kept = running_sum(kept, g, "_desc", ["k"], bucket)
    fpr = F.try_divide(F.col("cum_neg").cast("double"), F.when(F.col("tot_neg") > 0, F.col("tot_neg")))
    tpr = F.try_divide(F.col("cum_pos").cast("double"), F.when(F.col("tot_pos") > 0, F.col("tot_pos")))
    pts = kept.select(*g, F.col("cum_k").cast("int").alias("point"), F.col("score").alias("threshold"),
                      fpr.alias("fpr"), tpr.alias("tpr"))
    origin = t.groupBy(*g).agg(F.first("tot_pos").alias("P"), F.first("tot_neg").alias("N")).select(
        *g, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"), F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"))
    return origin.unionByName(pts)


def confusion_table(counts: DataFrame, group_cols=GROUP) -> DataFrame:
    """The four confusion cells per group with actual and predicted class, count and percent of rows."""
    n = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    cells = [("TN", 0, 0, "tn"), ("FP", 0, 1, "fp"), ("FN", 1, 0, "fn"), ("TP", 1, 1, "tp")]
    long = counts.select(*group_cols, n.alias("_n"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("cell"), F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(k).alias("count"))
        for c, a, p, k in cells])))
    return long.select(*group_cols, "cell", "actual", "predicted", "count",
                       F.try_divide(100.0 * F.col("count"), F.col("_n")).alias("pct"))


def classification_report(counts: DataFrame, group_cols=GROUP) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted averages."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    s = counts.select(*group_cols, p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
                      (tn + fp).alias("s0"), (tp + fn).alias("s1"), n.alias("n"), _ratio(tn + tp, n).alias("acc"))
    s = s.withColumn("f0", _f1(F.col("p0"), F.col("r0"))).withColumn("f1_", _f1(F.col("p1"), F.col("r1")))

    def row(label, p, r, f, sup):
        return F.struct(F.lit(label).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        sup.cast("bigint").alias("support"))

    wavg = lambda a, b: (a * F.col("s0") + b * F.col("s1")) / F.col("n")
    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1_"), F.col("s1")),
        row("accuracy", F.col("acc"), F.col("acc"), F.col("acc"), F.col("n")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1_")) / 2, F.col("n")),
        row("weighted avg", wavg(F.col("p0"), F.col("p1")), wavg(F.col("r0"), F.col("r1")),
            wavg(F.col("f0"), F.col("f1_")), F.col("n")),
    )
    return s.where(F.col("n") > 0).select(*group_cols, F.inline(rows))


def overview_kpis(df: DataFrame, group_cols=GROUP, threshold: float = 0.5, proba_col: str = "y_proba", **kw) -> DataFrame:
    """Rows, flagged rows and flagged share at the threshold, and ROC AUC (null for one class)."""
    g = list(group_cols)
    flagged = df.groupBy(*g).agg(F.count(F.lit(1)).alias("rows"),
                                 F.count_if(F.col(proba_col) >= F.lit(float(threshold))).alias("flagged"))
    a = areas(df, g, proba_col=proba_col, **kw)
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("roc_auc"))
    return flagged.join(a, g).select(*g, "rows", "flagged", (F.col("flagged") / F.col("rows")).alias("flagged_rate"),
                                     auc.alias("roc_auc"))


def score_histogram(df: DataFrame, group_cols=("run_id",), bins: int = 40, proba_col: str = "y_proba") -> DataFrame:
    """Equal-width bins of scores per group over the observed score range."""
    return equal_width_histogram(df, proba_col, bins, group_cols)


def error_cases(df: DataFrame, group_cols=("run_id",), threshold: float = 0.5, id_col: str = "purchase_id",
                true_col: str = "y_true", proba_col: str = "y_proba", strict: bool = False) -> DataFrame:
    """One true positive, false positive and false negative per group: the smallest id of each.

    A case without rows is left out; ``strict`` raises instead.
    """
    flag = F.col(proba_col) >= F.lit(float(threshold))
    pos = F.col(true_col) == 1
    case = (F.when(pos & flag, "true_positive").when(~pos & flag, "false_positive").when(pos & ~flag, "false_negative"))
    tagged = df.select(*group_cols, case.alias("case"), id_col, true_col, proba_col).where(F.col("case").isNotNull())
    out = tagged.groupBy(*group_cols, "case").agg(
        F.min_by(F.struct(id_col, true_col, proba_col), F.col(id_col)).alias("_r")).select(*group_cols, "case", "_r.*")
    if strict:
        n_groups = df.select(*group_cols).distinct().count()
        if out.count() != 3 * n_groups:
            raise RuntimeError("some group lacks a true positive, false positive or false negative")
    return out


def risk_bands(df: DataFrame, proba_col: str = "y_proba", low: float = 0.4, high: float = 0.7,
               flag_at: float = 0.5) -> DataFrame:
    """Add the risk gauge: percentage, band (low / medium / high, closed on the left) and high-risk flag.

    A row-wise projection, so it applies unchanged to a streaming frame.
    """
    p = F.col(proba_col)
    band = F.when(p < low, "low").when(p < high, "medium").otherwise("high")
    return df.withColumn("risk_pct", 100.0 * p).withColumn("risk_band", band).withColumn(
        "high_risk", p >= F.lit(float(flag_at)))
