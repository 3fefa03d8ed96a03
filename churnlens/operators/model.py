"""The churn model: imputation, input vector, exact hold-out split and random forest.

The fitted model is a ``PipelineModel`` that carries its own preprocessing: a
cast of the language-model score, an imputer holding the fill value for the
unscored marker -1, the ordered feature assembler and the forest.  Saving it
saves all of that, so a separate scoring job needs nothing else.

Reproducibility.  The forest's bootstrap samples are drawn per partition, so the
same seed only repeats on the same partitioning.  Training rows are therefore
hash-partitioned into a fixed number of partitions and sorted by subscription_id
before fitting: the fitted trees do not depend on how the input arrived.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Imputer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions.hashing import keyed_hash
from churnlens.schemas import FALLBACK_SCORE, LABEL, MODEL_INPUTS, UNSCORED

TREES = 100
SEED = 42
MAX_DEPTH = 10
FEATURES_PER_SPLIT = "2"  # floor(sqrt(6)) inputs considered at each split
MAX_BINS = 128
TEST_SHARE = 0.2
# Training rows are spread over at least this many partitions, and one more per
# ROWS_PER_PARTITION rows: a count that follows the data, not the cluster, so the
# same input always gives the same trees.
TRAINING_PARTITIONS = 16
ROWS_PER_PARTITION = 250_000
# Memory for split statistics per pass, and caching of each row's node: fewer
# passes over the training rows, the same trees.
TREE_MEMORY_MB = 1024

_SCORE_INPUT = "llm_risk_score_input"
_SCORE_FILLED = "llm_risk_score_filled"


# --- imputation and the input vector ---------------------------------------------------------

def fill_value(features: DataFrame) -> float:
    """Mean of the present language-model scores, or the neutral score when none is present."""
    present = F.col("llm_risk_score") != UNSCORED
    row = features.agg(F.avg(F.when(present, F.col("llm_risk_score").cast("double"))).alias("m")).first()
    return float(FALLBACK_SCORE) if row is None or row["m"] is None else float(row["m"])


def impute_llm_score(features: DataFrame, value: float | None = None) -> DataFrame:
    """Replace -1 by ``value`` (default: the mean over these rows); the score becomes a double."""
    fill = fill_value(features) if value is None else float(value)
    score = F.col("llm_risk_score")
    return features.withColumn(
        "llm_risk_score",
        F.when(score == UNSCORED, F.lit(fill)).otherwise(score.cast("double")),
    )


def assemble_features(imputed: DataFrame) -> DataFrame:
    """customer_id, features (array of the six inputs as doubles, in order), label.

    A null input fails the job instead of silently dropping or filling the row.
    """
    cols = [F.col(c).cast("double") for c in MODEL_INPUTS]
    any_null = F.greatest(*[c.isNull().cast("int") for c in cols]) == 1
    vector = F.when(any_null, F.raise_error(F.lit("null model input in a feature row"))).otherwise(F.array(*cols))
    return imputed.select(
        "customer_id",
        vector.cast(T.ArrayType(T.DoubleType())).alias("features"),
        F.col(LABEL).cast("int").alias("label"),
    )


# --- the exact, seeded hold-out split -----------------------------------------------------------

def split_rows(features: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED,
               key: str = "subscription_id", buckets_bits: int = 16) -> DataFrame:
    """Add ``is_test``: exactly ceil(test_share * n) rows, the ones with the smallest keyed hash.

    The hash of (seed, key) orders the rows independently of partitioning and
    arrival order.  Finding the cut needs no global sort: a histogram of the
    hash's top ``buckets_bits`` bits (at most 65,536 small rows) locates the bucket
    holding the cut, and only that bucket's rows are ordered to find the exact
    threshold.  Ties of the 64-bit hash are broken by the key.
    """
    shift = 64 - buckets_bits
    hashed = features.withColumn("_h", keyed_hash(seed, "holdout", F.col(key))).withColumn(
        "_bucket", F.shiftright("_h", shift)
    )
    hist = hashed.groupBy("_bucket").agg(F.count("*").alias("k")).orderBy("_bucket").collect()
    n = sum(r["k"] for r in hist)
    want = math.ceil(round(test_share * n, 9))
    threshold = None
    if want > 0:
        seen = 0
        for r in hist:
            if seen + r["k"] >= want:
                cut_bucket, rest = r["_bucket"], want - seen
                break
            seen += r["k"]
        last = (
            hashed.where(F.col("_bucket") == cut_bucket)
            .select("_h", key)
            .orderBy("_h", key)
            .limit(rest)
            .agg(F.max(F.struct("_h", key)).alias("t"))
            .first()["t"]
        )
        threshold = (last["_h"], last[key])
    if threshold is None:
        flag = F.lit(False)
    else:
        flag = F.struct(F.col("_h"), F.col(key)) <= F.struct(F.lit(threshold[0]), F.lit(threshold[1]))
    return hashed.withColumn("is_test", flag).drop("_h", "_bucket")


# --- fitting ----------------------------------------------------------------------------------------

def _preprocessing(spark: SparkSession, fill: float, inputs: list[str]) -> list:
    if "llm_risk_score" not in inputs:
        return [VectorAssembler(inputCols=inputs, outputCol="features_vec", handleInvalid="error")]
    cast = SQLTransformer(statement=f"SELECT *, CAST(llm_risk_score AS DOUBLE) AS {_SCORE_INPUT} FROM __THIS__")
    one = spark.createDataFrame([(float(fill),)], T.StructType([T.StructField(_SCORE_INPUT, T.DoubleType())]))
    imputer = Imputer(strategy="mean", missingValue=float(UNSCORED), inputCols=[_SCORE_INPUT],
                      outputCols=[_SCORE_FILLED]).fit(one)
    assembler = VectorAssembler(
        inputCols=[c if c != "llm_risk_score" else _SCORE_FILLED for c in inputs],
        outputCol="features_vec",
        handleInvalid="error",
    )
    return [cast, imputer, assembler]


def training_partitions(rows: int) -> int:
    return max(TRAINING_PARTITIONS, math.ceil(rows / ROWS_PER_PARTITION))


def fit_forest(train_rows: DataFrame, fill: float, trees: int = TREES, seed: int = SEED,
               max_depth: int = MAX_DEPTH, partitions: int | None = None, inputs: list[str] = MODEL_INPUTS,
               label: str = LABEL) -> PipelineModel:
    """Fit preprocessing + random forest on the training rows (label is_churned unless another is named).

    ``partitions`` defaults to a count derived from the number of training rows.
    """
    spark = train_rows.sparkSession
    if partitions is None:
        partitions = training_partitions(train_rows.count())
    pre = PipelineModel(stages=_preprocessing(spark, fill, inputs))
    canonical = (
        train_rows.repartition(partitions, "subscription_id")
        .sortWithinPartitions("subscription_id")
        .withColumn("label_d", F.col(label).cast("double"))
    )
    # Fitting reads the rows several times before it keeps its own copy; they are sorted once.
    prepared = pre.transform(canonical).select("features_vec", "label_d").persist()
    forest = RandomForestClassifier(
        featuresCol="features_vec",
        labelCol="label_d",
        numTrees=trees,
        seed=seed,
        maxDepth=max_depth,
        featureSubsetStrategy=FEATURES_PER_SPLIT,
        maxBins=MAX_BINS,
        probabilityCol="probability_vec",
        rawPredictionCol="raw_prediction_vec",
        predictionCol="forest_prediction",
        maxMemoryInMB=TREE_MEMORY_MB,
        cacheNodeIds=True,
    )
    try:
        forest = forest.fit(prepared)
    finally:
        prepared.unpersist()
    return PipelineModel(stages=[*pre.stages, forest])


def churn_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` plus ``probability``: the forest's probability of churn (label 1)."""
    out = model.transform(rows)
    return out.withColumn("probability", vector_to_array("probability_vec")[1]).drop(
        _SCORE_INPUT, _SCORE_FILLED, "features_vec", "probability_vec", "raw_prediction_vec", "forest_prediction"
    )


def predict_class(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` plus probability and ``prediction``: 1 exactly when probability is above 0.5."""
    return churn_probability(model, rows).withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


# --- inspecting and storing -------------------------------------------------------------------------

def forest_of(model: PipelineModel):
    return model.stages[-1]


def stored_fill_value(model: PipelineModel) -> float:
    return float(model.stages[1].surrogateDF.first()[0])


def model_inputs(model: PipelineModel) -> list[str]:
    return ["llm_risk_score" if c == _SCORE_FILLED else c for c in model.stages[2].getInputCols()]


def feature_importance(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """The six inputs with their impurity importance (summing to 1) and rank."""
    values = forest_of(model).featureImportances.toArray().tolist()
    rows = list(zip(model_inputs(model), [float(v) for v in values]))
    df = spark.createDataFrame(rows, "feature string, importance double")
    rank = F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature").asc()))
    return df.select("feature", "importance", rank.cast("int").alias("rank"))


def save_model(model: PipelineModel, path: str) -> str:
    """Store the model with its preprocessing at ``path``, replacing any earlier one."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def describe_model(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """trees, features (model order), fill_value and positive_label of a model."""
    schema = "trees int, features array<string>, fill_value double, positive_label int"
    row = (int(forest_of(model).getNumTrees), model_inputs(model), stored_fill_value(model), 1)
    return spark.createDataFrame([row], schema)
