"""Feature preparation for training: selection, splits, folds, fitted imputation, scaling and one-hot encoding.

Fitting runs aggregates over the training rows and keeps only small parameter
tables (medians, divisors, modes, vocabularies); applying the fitted encoder is a
single projection. Ranks within a class (for splits and folds) use bucketed
positions, so a class that holds most of the rows is not gathered in one task.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.tables import require_columns
from .ranking import ROWS_PER_BUCKET, exact_quantiles, positions, with_quantile_bucket
from .sizing import DEFAULT_BROADCAST_ROWS

NUMERIC_FEATURES = [
    "purchase_value", "age", "time_since_signup", "hour_of_day", "day_of_week", "tx_count_user_id_1h",
    "tx_count_user_id_24h", "device_id_count", "ip_address_count", "user_total_transactions",
]
CATEGORICAL_FEATURES = ["source", "browser", "sex", "country"]
TARGET = "class"


def select_features(df: DataFrame, numeric=NUMERIC_FEATURES, categorical=CATEGORICAL_FEATURES,
                    target: str = TARGET, key: str = "purchase_id") -> DataFrame:
    """Keep the key, the configured features in order, and the label; a missing feature is an error."""
    require_columns(df.schema, [key, *numeric, *categorical, target], "feature table")
    return df.select(key, *numeric, *categorical, target)


def _hash_order(seed: int, key: str):
    return F.xxhash64(F.lit(seed), F.col(key))


def class_quotas(class_counts: dict, test_size: float) -> dict:
    """Test rows per class: ``ceil(test_size * n)`` shared by largest remainder."""
    n = sum(class_counts.values())
    total = math.ceil(test_size * n)
    exact = {c: total * k / n for c, k in class_counts.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(quota.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - quota[c]), c))[:left]:
        quota[c] += 1
    return quota


def stratified_split(df: DataFrame, test_size: float = 0.2, seed: int = 42, target: str = TARGET,
                     key: str = "purchase_id") -> DataFrame:
    """Add ``split`` ('train' / 'test'): a seeded, class-stratified split with exact quotas.

    Within each class the rows with the smallest ``xxhash64(seed, key)`` are the test
    rows, so a rerun gives the same split.
    """
    counts = {r[target]: r["n"] for r in df.groupBy(target).agg(F.count(F.lit(1)).alias("n")).collect()}
    quota = class_quotas(counts, test_size)
    staged = df.withColumn("_h", _hash_order(seed, key))
    bucket_bits = max(1, (sum(counts.values()) // ROWS_PER_BUCKET).bit_length())
    ranked = positions(staged, [target], ["_h", key], F.shiftright(F.col("_h"), 64 - bucket_bits), "_pos")
    q = F.lit(0)
    for c, k in quota.items():
        q = F.when(F.col(target) == c, F.lit(k)).otherwise(q)
    return ranked.withColumn("split", F.when(F.col("_pos") < q, "test").otherwise("train")).drop("_h", "_pos")


def stratified_folds(df: DataFrame, k: int = 5, target: str = TARGET, key: str = "purchase_id",
                     out_col: str = "fold") -> DataFrame:
    """Add ``fold``: within each class, rows ordered by key are cut into k contiguous blocks.

    With n rows in a class, the first ``n mod k`` blocks hold ``n // k + 1`` rows.
    """
    staged = with_quantile_bucket(df, key)
    ranked = positions(staged, [target], [key], F.col("_qb"), "_pos")
    sizes = df.groupBy(target).agg(F.count(F.lit(1)).alias("_n"))
    j = ranked.join(F.broadcast(sizes), target)
    q, r, pos = F.floor(F.col("_n") / k), F.col("_n") % k, F.col("_pos")
    fold = F.when(pos < r * (q + 1), F.floor(pos / (q + 1))).otherwise(r + F.floor((pos - r * (q + 1)) / q))
    return j.withColumn(out_col, fold.cast("int")).drop("_qb", "_pos", "_n")


def _long(df: DataFrame, columns, cast: str) -> DataFrame:
    return df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast(cast).alias("value"))
                                        for c in columns])))


def fit_medians(df: DataFrame, numeric=NUMERIC_FEATURES) -> DataFrame:
    """Per numeric feature with a non-null value: exact median and the number of nulls to fill."""
    long = _long(df, numeric, "double")
    med = exact_quantiles(long, ["feature"], "value", [0.5]).select("feature", F.col("value").alias("median"))
    missing = long.groupBy("feature").agg(F.count_if(F.col("value").isNull()).alias("missing"))
    return med.join(missing, "feature")


def fit_scales(df: DataFrame, medians: dict, numeric=NUMERIC_FEATURES) -> DataFrame:
    """Per feature: population standard deviation after median filling (1.0 when 0); no centring."""
    cols = [c for c in numeric if c in medians]
    filled = df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(float(medians[c]))).alias(c) for c in cols])
    long = _long(filled, cols, "double")
    sd = long.groupBy("feature").agg(F.stddev_pop("value").alias("_s"))
    return sd.select("feature", F.when(F.col("_s") == 0, F.lit(1.0)).otherwise(F.col("_s")).alias("scale"))


def fit_modes(df: DataFrame, categorical=CATEGORICAL_FEATURES) -> DataFrame:
    """Per categorical feature: the most frequent non-null value (smallest on ties), its count, nulls."""
    long = _long(df, categorical, "string")
    missing = long.groupBy("feature").agg(F.count_if(F.col("value").isNull()).alias("missing"))
    counts = long.where(F.col("value").isNotNull()).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("count"))
    from pyspark.sql import Window
    w = Window.partitionBy("feature").orderBy(F.desc("count"), F.asc("value"))
    top = counts.withColumn("_r", F.row_number().over(w)).where("_r = 1").select("feature", F.col("value").alias("mode"), "count")
    return top.join(missing, "feature")


def fit_vocabulary(df: DataFrame, modes: dict, categorical=CATEGORICAL_FEATURES, min_frequency: int = 10) -> DataFrame:
    """``feature``, ``value``, ``count`` and ``frequent`` of every value after mode filling.

    Frequent values, seen at least ``min_frequency`` times, get a one-hot column each. One
    column ``<feature>_infrequent`` stands for all others.
    """
    filled = df.select(*[F.coalesce(F.col(c).cast("string"), F.lit(modes.get(c))).alias(c) for c in categorical])
    counts = _long(filled, categorical, "string").where(F.col("value").isNotNull()).groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("count"))
    return counts.withColumn("frequent", F.col("count") >= min_frequency)


@dataclass
class Encoder:
    """Fitted preprocessing: medians and divisors for numerics, modes and vocabularies for categories.

    Values with a column of their own are part of the encoder. The rare ones, however many,
    stay in a stored table that rows are joined with.
    """

    numeric: list
    categorical: list
    medians: dict
    scales: dict
    modes: dict
    vocab: dict                                       # feature -> frequent values in column order
    rare: dict = field(default_factory=dict)          # feature -> number of values under the frequency floor
    vocabulary: str | None = None                     # folder of all values, see ``fit_vocabulary``; none if no value is rare

    def column_names(self) -> list:
        names = [c for c in self.numeric if c in self.medians]
        for c in self.categorical:
            names += [f"{c}_{v}" for v in self.vocab.get(c, [])]
            if self.rare.get(c):
                names.append(f"{c}_infrequent")
        return names

    def encode(self, df: DataFrame) -> DataFrame:
        """``df`` with the array ``features``: scaled numerics, then one-hot categories.

        Values never seen in fitting set no column. Rare values are broadcast if their
        number, known from fitting, allows it.
        """
        columns = [c for c in df.columns if c != "features"]
        parts = [F.coalesce(F.col(c).cast("double"), F.lit(float(self.medians[c]))) / F.lit(float(self.scales[c]))
                 for c in self.numeric if c in self.medians]
        for c in self.categorical:
            v = F.coalesce(F.col(c).cast("string"), F.lit(self.modes.get(c)))
            parts += [F.when(v == F.lit(val), 1.0).otherwise(0.0) for val in self.vocab.get(c, [])]
            if self.rare.get(c):
                seen = df.sparkSession.read.parquet(self.vocabulary).where(~F.col("frequent") & (F.col("feature") == c)).select(
                    F.col("value").alias(f"_rare_{c}"))
                df = df.join(F.broadcast(seen) if self.rare[c] <= DEFAULT_BROADCAST_ROWS else seen, v == F.col(f"_rare_{c}"), "left")
                parts.append(F.when(F.col(f"_rare_{c}").isNotNull(), 1.0).otherwise(0.0))
        return df.select(*columns, F.array(*parts).alias("features"))

    def transform(self, df: DataFrame, key: str = "purchase_id", target: str = TARGET, extra=()) -> DataFrame:
        """``key, features, target`` (and ``extra`` columns) with the encoded feature array."""
        return self.encode(df).select(key, "features", target, *extra)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "Encoder":
        return cls(**json.loads(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the encoder to the folder ``path``, and its vocabulary beside it."""
        if self.vocabulary:
            spark.read.parquet(self.vocabulary).write.mode("overwrite").parquet(f"{path}_vocabulary")
        spark.createDataFrame([(self.to_json(),)], "encoder string").coalesce(1).write.mode("overwrite").json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoder":
        stored = cls.from_json(spark.read.json(path).first()["encoder"])
        return replace(stored, vocabulary=f"{path}_vocabulary") if stored.vocabulary else stored


def fit_encoder(df: DataFrame, numeric=NUMERIC_FEATURES, categorical=CATEGORICAL_FEATURES,
                min_frequency: int = 10) -> Encoder:
    """Fit medians, divisors, modes and vocabularies on the training rows.

    Only the parameters of the encoded columns reach the driver; rare category values stay
    in a table under the shared folder.
    """
    numeric, categorical = list(numeric), list(categorical)
    med = {r["feature"]: r["median"] for r in fit_medians(df, numeric).collect()}
    scales = {r["feature"]: r["scale"] for r in fit_scales(df, med, numeric).collect()}
    modes = {r["feature"]: r["mode"] for r in fit_modes(df, categorical).collect()} if categorical else {}
    if not categorical:
        return Encoder(numeric, categorical, med, scales, modes, {})
    path = new_work_dir(df.sparkSession, "vocabulary")
    fit_vocabulary(df, modes, categorical, min_frequency).write.parquet(path)
    values = df.sparkSession.read.parquet(path)
    frequent = values.where("frequent").select("feature", "value").collect()
    vocab = {c: sorted((r["value"] for r in frequent if r["feature"] == c), key=lambda s: s.encode("utf-8")) for c in categorical}
    rare = {r["feature"]: r["count"] for r in values.where("not frequent").groupBy("feature").count().collect()}
    return Encoder(numeric, categorical, med, scales, modes, vocab, rare, path if rare else None)


def vocabulary_table(spark: SparkSession, df: DataFrame, enc: Encoder, min_frequency: int = 10) -> DataFrame:
    """The encoder's one-hot columns: feature, position, column name, value and training count."""
    voc = fit_vocabulary(df, enc.modes, enc.categorical, min_frequency)
    freq = voc.where("frequent").select("feature", "value", "count")
    infreq = voc.where(~F.col("frequent")).groupBy("feature").agg(F.sum("count").alias("count")).select(
        "feature", F.lit(None).cast("string").alias("value"), "count")
    rows = []
    for c in enc.categorical:
        for i, v in enumerate(enc.vocab.get(c, [])):
            rows.append((c, i, f"{c}_{v}", v))
        if enc.rare.get(c):
            rows.append((c, len(enc.vocab.get(c, [])), f"{c}_infrequent", None))
    layout = spark.createDataFrame(rows, "feature string, position int, column_name string, value string")
    counts = freq.unionByName(infreq)
    return layout.join(counts, [layout["feature"].eqNullSafe(counts["feature"]), layout["value"].eqNullSafe(counts["value"])]) \
        .select(layout["feature"], "position", "column_name", layout["value"], F.col("count").cast("bigint").alias("count"))


def class_weights(df: DataFrame, target: str = TARGET) -> DataFrame:
    """Balanced weights per class present: ``n / (2 * count)``."""
    counts = df.groupBy(target).agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count").alias("_n"))
    return counts.crossJoin(F.broadcast(total)).select(
        F.col(target).alias("class"), "count", (F.col("_n") / (2.0 * F.col("count"))).alias("weight"))


def sanitize_names(spark: SparkSession, names) -> DataFrame:
    """Names with spaces, '-' and '.' replaced by '_', and whether they clash ignoring case."""
    rows = [(i, n, n.replace(" ", "_").replace("-", "_").replace(".", "_")) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "column_index int, original_name string, sanitized_name string")
    from pyspark.sql import Window
    w = Window.partitionBy(F.lower("sanitized_name"))
    return df.withColumn("collides", F.count(F.lit(1)).over(w) > 1)
