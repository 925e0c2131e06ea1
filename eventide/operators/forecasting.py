"""Forecast training and scoring: ordered splits, boosted trees, feature sweeps, pinned sets.

Models are Spark ML pipelines fitted on DataFrames; only fitted parameters
and a handful of metric rows ever reach the driver.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.core import round_half_up
from eventide.sources.sinks import read_versioned, write_versioned
from eventide.sources.tables import scan_or_empty


def regression_metrics(df: DataFrame, actual: str, predicted: str, by: list[str] | None = None) -> DataFrame:
    """n, MAE, RMSE and R squared = 1 - MSE / population variance (null when that variance is 0)."""
    by = by or []
    err = F.col(predicted) - F.col(actual)
    agg = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"),
                              F.avg(err * err).alias("mse"), F.var_pop(actual).alias("var"))
    return agg.select(*by, "n", "mae", F.sqrt("mse").alias("rmse"),
                      F.when(F.col("var") > 0, 1 - F.col("mse") / F.col("var")).alias("r2"))


def holdout_days(df: DataFrame, day: str = "day", test_fraction: float = 0.2) -> DataFrame:
    """The last ``ceil(test_fraction * n)`` of the n distinct days: a day is never split.

    The ranking runs over the distinct days only (one row per calendar day).
    """
    days = df.select(day).distinct()
    ranked = days.select(day, F.row_number().over(Window.orderBy(F.desc(day))).alias("_rk"),
                         F.count(F.lit(1)).over(Window.partitionBy()).alias("_n"))
    return ranked.where(F.col("_rk") <= F.ceil(F.col("_n") * test_fraction)).select(day)


def ordered_split(df: DataFrame, day: str = "day", test_fraction: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """Unshuffled split by day: (train, test)."""
    flagged = df.join(holdout_days(df, day, test_fraction).withColumn("_test", F.lit(True)), day, "left")
    train = flagged.where(F.col("_test").isNull()).drop("_test")
    test = flagged.where(F.col("_test")).drop("_test")
    return train, test


@dataclass(frozen=True)
class TreeParams:
    """Boosted-tree settings; fixed seeds keep fits reproducible."""

    max_iter: int = 20
    max_depth: int = 3
    step_size: float = 0.2
    seed: int = 42


#: Training rows that one task of a fit handles.
ROWS_PER_TASK = 200_000


def fit_trees(train: DataFrame, features: list[str], label: str, params: TreeParams = TreeParams()) -> PipelineModel:
    """Fit a gradient-boosted regression tree pipeline on the given feature columns.

    A fit passes over its rows a hundred times and more, and every task of a
    pass reports to the driver, so the rows are gathered into as few
    partitions as their number needs.
    """
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="_features", handleInvalid="error"),
        GBTRegressor(featuresCol="_features", labelCol=label, predictionCol="prediction",
                     maxIter=params.max_iter, maxDepth=params.max_depth, stepSize=params.step_size,
                     seed=params.seed)])
    rows = train.select(*features, label).persist()
    try:
        return pipe.fit(rows.coalesce(max(1, -(-rows.count() // ROWS_PER_TASK))))
    finally:
        rows.unpersist()


def fit_many(jobs: list[tuple[DataFrame, list[str]]], label: str, params: TreeParams = TreeParams(),
             parallelism: int = 8) -> list[PipelineModel]:
    """Fit independent models concurrently, one driver thread per fit.

    Each fit is a series of small Spark jobs; submitting several at once
    keeps the cluster busy instead of waiting on one fit's job barriers
    (the same approach Spark ML's tuning uses for its ``parallelism``).
    """
    from concurrent.futures import ThreadPoolExecutor
    if not jobs:
        return []
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(jobs)))) as pool:
        return list(pool.map(lambda j: fit_trees(j[0], j[1], label, params), jobs))


def predict(model: PipelineModel, df: DataFrame, out: str = "prediction") -> DataFrame:
    """Model predictions as a column, without the assembled vector."""
    scored = model.transform(df).drop("_features")
    return scored if out == "prediction" else scored.withColumnRenamed("prediction", out)


def feature_importance(model: PipelineModel, features: list[str]) -> list[tuple[str, float]]:
    """Importance of each feature in the fitted trees."""
    imp = model.stages[-1].featureImportances.toArray()
    return list(zip(features, [float(x) for x in imp]))


@dataclass
class TrainResult:
    model: PipelineModel
    metrics: DataFrame
    importance: list[tuple[str, float]]
    train: DataFrame
    test: DataFrame


def train_and_score(frame: DataFrame, features: list[str], label: str = "pm2_5", baseline: str | None = "baseline",
                    params: TreeParams = TreeParams(), day: str = "day") -> TrainResult:
    """Fit on the early days, then score the model and the baseline on the same last days.

    Returns one metrics row per predictor: ``model`` and (if given) ``baseline``.
    """
    train, test = ordered_split(frame, day)
    model = fit_trees(train, features, label, params)
    scored = predict(model, test)
    n_train = train.count()
    parts = [regression_metrics(scored, label, "prediction").select(F.lit("model").alias("predictor"), "*")]
    if baseline:
        parts.append(regression_metrics(test, label, baseline).select(F.lit("baseline").alias("predictor"), "*"))
    metrics = parts[0]
    for p in parts[1:]:
        metrics = metrics.unionByName(p)
    metrics = metrics.select("predictor", F.lit(n_train).cast("long").alias("train_rows"),
                             F.col("n").alias("test_rows"), "mae", "rmse", "r2")
    return TrainResult(model, metrics, feature_importance(model, features), train, test)


def choose_feature_set(maes: list[float], min_gain: float = 0.05) -> int:
    """Index of the first set whose successor cuts the rounded MAE by under ``min_gain``, else the last."""
    for i in range(len(maes) - 1):
        a, b = maes[i], maes[i + 1]
        if a is None or b is None:
            continue
        gain = (a - b) / a if a else 0.0
        if gain < min_gain:
            return i
    return len(maes) - 1


def rounded(c: str | Column, places: int = 2) -> Column:
    return round_half_up(c, places)


@dataclass(frozen=True)
class PinnedSet:
    run_id: str
    path: str
    rows: int
    checksum: str


def order_free_checksum(df: DataFrame) -> DataFrame:
    """Row count and the sum of a 64-bit hash of every row: equal for equal multisets of rows."""
    h = F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")
    return df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(h), F.lit(0)).cast("string").alias("checksum"))


def pin_training_set(frame: DataFrame, base: str, run_id: str | None = None) -> PinnedSet:
    """Write a run's training rows to their own folder and record their count and checksum."""
    run_id = run_id or uuid.uuid4().hex
    path = f"{base.rstrip('/')}/run={run_id}"
    frame.write.mode("errorifexists").parquet(path)
    stored = frame.sparkSession.read.parquet(path)
    r = order_free_checksum(stored).first()
    return PinnedSet(run_id, path, int(r.rows), r.checksum)


def verify_pinned(spark: SparkSession, pinned: PinnedSet, schema: str | None = None) -> bool:
    """Whether the pinned rows are still exactly what was recorded."""
    df = scan_or_empty(spark, pinned.path, schema) if schema else spark.read.parquet(pinned.path)
    r = order_free_checksum(df).first()
    return int(r.rows) == pinned.rows and r.checksum == pinned.checksum




class ModelStore:
    """Fitted models under their versions, and the table of aliases under which they serve."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def save(self, version: str, model: PipelineModel) -> None:
        model.write().overwrite().save(f"{self.root}/models/{version}")

    def load(self, version: str) -> PipelineModel:
        return PipelineModel.load(f"{self.root}/models/{version}")

    def aliases(self) -> dict[str, str]:
        """The version behind each alias; none before the first are set."""
        table = read_versioned(self.spark, f"{self.root}/aliases")
        return {} if table is None else {r.alias: r.version for r in table.collect()}

    def serve(self, aliases: dict[str, str]) -> None:
        """Let the aliases stand for these versions from now on."""
        rows = self.spark.createDataFrame(sorted(aliases.items()), "alias string, version string")
        write_versioned(rows.coalesce(1), f"{self.root}/aliases")

    def promote(self) -> None:
        """The challenger becomes champion and the champion challenger."""
        now = self.aliases()
        self.serve(now | {"champion": now["challenger"], "challenger": now["champion"]})
