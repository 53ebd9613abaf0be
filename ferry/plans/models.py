"""Models learned from the ledger: will a run fail, and how long will it take.

Both are Spark ML models fitted where the data lives. Rows are split
into training and held-out sets by a hash of the job id, so a job's runs
never fall on both sides, the split is the same on every run, and the
held-out rows measure how well the model generalises.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators.ledger import STATUS_FAILED, STATUS_RUNNING, fold_jobs
from ferry.operators.objects import is_par1
from ferry.operators.runs import closed_runs, seconds_between, with_next_finish
from ferry.session import new_work_dir
from ferry.sources import tables

HELD_OUT_PERCENT = 20


def split_of(job_id) -> F.Column:
    """``test`` for about one job in five (by a hash of its id), else ``train``."""
    bucket = F.pmod(F.xxhash64(job_id), F.lit(100))
    return F.when(bucket < HELD_OUT_PERCENT, F.lit("test")).otherwise(F.lit("train"))


def _persisted(spark: SparkSession, model: PipelineModel, name: str) -> PipelineModel:
    """Save a fitted model under the shared root and score with the saved copy.

    The copy carries no training summary, which holds the session and must
    not travel with scoring tasks.
    """
    path = new_work_dir(spark, name)
    model.write().save(path)
    return PipelineModel.load(path)


def upload_features(spark: SparkSession, root: str) -> DataFrame:
    """What is known when a file is uploaded, per job."""
    jobs = fold_jobs(tables.job_changes(spark, root))
    objs = tables.input_objects(spark, root).select(
        F.col("object_key").alias("input_key"), "size_bytes",
        (is_par1("head_bytes") & is_par1("tail_bytes")).alias("magic_ok"))
    name = F.coalesce(F.col("file_name"), F.lit(""))
    j = jobs.join(objs, "input_key", "left")
    return j.select(
        "job_id",
        F.log1p(F.coalesce(F.col("file_size"), F.lit(0)).cast("double")).alias("log_claimed"),
        F.log1p(F.coalesce(F.col("size_bytes"), F.lit(0)).cast("double")).alias("log_actual"),
        F.col("size_bytes").isNull().cast("double").alias("no_object"),
        F.coalesce(F.col("magic_ok"), F.lit(False)).cast("double").alias("magic_ok"),
        (F.col("size_bytes") != F.col("file_size")).cast("double").alias("size_differs"),
        name.endswith(".parquet").cast("double").alias("parquet_name"),
        F.lower(name).endswith(".parquet").cast("double").alias("parquet_any_case"),
        (F.trim(name) != name).cast("double").alias("padded_name"),
        name.contains(" ").cast("double").alias("space_in_name"),
        F.col("file_name").isNull().cast("double").alias("unregistered"),
        (F.length(name) > 100).cast("double").alias("long_name"),
        F.hour(F.col("created_at")).cast("double").alias("hour"),
        F.dayofweek(F.col("created_at")).cast("double").alias("weekday"))


FAILURE_FEATURES = ("log_claimed", "log_actual", "no_object", "magic_ok", "size_differs",
                    "parquet_name", "parquet_any_case", "padded_name", "space_in_name",
                    "unregistered", "long_name", "hour", "weekday")


def predict_job_failure(spark: SparkSession, root: str) -> DataFrame:
    """Per finished run: its outcome, the learned chance it fails, and its split."""
    runs = (with_next_finish(tables.job_changes(spark, root))
            .where((F.col("status") == STATUS_RUNNING) & F.col("finish").isNotNull())
            .select("job_id", "change_id",
                    (F.col("finish")["change_id"]).alias("finish_id")))
    finishes = tables.job_changes(spark, root).select(
        F.col("change_id").alias("finish_id"), F.col("status").alias("outcome")).dropDuplicates(["finish_id"])
    data = (runs.join(finishes, "finish_id").join(upload_features(spark, root), "job_id")
            .fillna(0.0, list(FAILURE_FEATURES))
            .withColumn("label", (F.col("outcome") == STATUS_FAILED).cast("double"))
            .withColumn("split", split_of(F.col("job_id"))))
    estimator = Pipeline(stages=[
        VectorAssembler(inputCols=list(FAILURE_FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)])
    model = _persisted(spark, estimator.fit(data.where(F.col("split") == "train")), "failure_model")
    scored = model.transform(data)
    return scored.select(
        "job_id", F.col("change_id").alias("run_change_id"), F.col("label").cast("boolean").alias("failed"),
        vector_to_array("probability")[1].alias("failure_probability"), "split")


def predict_run_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Per completed run: its run time and the time learned from input size and rows."""
    changes = tables.job_changes(spark, root)
    runs = closed_runs(changes).select(
        "job_id", "change_id",
        seconds_between(F.col("started_at"), F.col("ended_at")).alias("seconds"))
    fold = fold_jobs(changes).select("job_id", "record_count", "input_key", "file_size")
    objs = tables.input_objects(spark, root).select(F.col("object_key").alias("input_key"), "size_bytes")
    data = (runs.where(F.col("seconds") >= 0).join(fold, "job_id").join(objs, "input_key", "left")
            .where(F.col("record_count").isNotNull())
            .select("job_id", "change_id", "seconds",
                    F.coalesce("size_bytes", "file_size").cast("double").alias("input_bytes"),
                    F.col("record_count").cast("double").alias("records"))
            .fillna(0.0, ["input_bytes"])
            .withColumn("split", split_of(F.col("job_id"))))
    data = (data.withColumn("log_bytes", F.log1p("input_bytes"))
            .withColumn("log_records", F.log1p("records")))
    regression = LinearRegression(featuresCol="features", labelCol="seconds", elasticNetParam=1.0)
    estimator = Pipeline(stages=[
        VectorAssembler(inputCols=["input_bytes", "records", "log_bytes", "log_records"],
                        outputCol="features"),
        regression])
    # The lasso penalty is chosen by 3-fold cross-validation on the training
    # rows: where size and row count carry little signal it shrinks the model
    # towards the mean run time instead of fitting noise.
    grid = ParamGridBuilder().addGrid(regression.regParam, [0.0, 1.0, 10.0, 100.0]).build()
    search = CrossValidator(estimator=estimator, estimatorParamMaps=grid, numFolds=3, seed=7,
                            evaluator=RegressionEvaluator(labelCol="seconds", metricName="rmse"))
    best = search.fit(data.where(F.col("split") == "train")).bestModel
    model = _persisted(spark, best, "run_time_model")
    return model.transform(data).select(
        "job_id", F.col("change_id").alias("run_change_id"), "input_bytes", "records", "seconds",
        F.col("prediction").alias("predicted_seconds"), "split")
