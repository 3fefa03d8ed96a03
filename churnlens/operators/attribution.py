"""Which inputs drive a row's churn score, by putting typical values in their place."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.model import churn_probability
from churnlens.schemas import MODEL_INPUTS

BINS = 1024


def lower_medians(rows: DataFrame, columns: list[str]) -> dict[str, float]:
    """The exact lower median of numeric columns without nulls: place ceil(n / 2) in ascending order.

    No column is sorted or gathered.  Each pass counts the rows in ``BINS`` equal
    parts of what is left of a column's range and keeps the part that holds the
    median, until that part has one value.
    """
    values = {c: F.col(c).cast("double") for c in columns}
    ends = rows.agg(F.count("*").alias("n"), *[f(v).alias(f"{c}_{f.__name__}") for c, v in values.items() for f in (F.min, F.max)]).first()
    if not ends["n"]:
        return {}
    place = dict.fromkeys(columns, (ends["n"] + 1) // 2)
    range_of = {c: (ends[f"{c}_min"], ends[f"{c}_max"]) for c in columns}
    while left := {c: r for c, r in range_of.items() if r[0] < r[1]}:
        binned = [
            F.struct(
                F.lit(c).alias("name"),
                values[c].alias("value"),
                F.when(values[c].between(low, high),
                       F.least(F.floor((values[c] - low) / (high - low) * BINS), F.lit(BINS - 1))).alias("bin"),
            )
            for c, (low, high) in left.items()
        ]
        # At most BINS rows per column.
        counts = (
            rows.select(F.explode(F.array(*binned)).alias("b")).select("b.*").where("bin is not null")
            .groupBy("name", "bin").agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
            .orderBy("name", "bin").collect()
        )
        for c in left:
            for part in (r for r in counts if r["name"] == c):
                if part["n"] >= place[c]:
                    range_of[c] = (part["low"], part["high"])
                    break
                place[c] -= part["n"]
    return {c: low for c, (low, _) in range_of.items()}


def input_effects(model: PipelineModel, rows: DataFrame, typical: dict[str, float]) -> DataFrame:
    """One row per input row and model input: value, typical, effect and rank, beside the ids.

    ``effect`` is the row's churn probability minus the one that the model gives
    when only this input takes its typical value.  The model runs once per input
    on the same rows, so nothing is shuffled.
    """
    scored = churn_probability(model, rows).withColumnRenamed("probability", "_own")
    for name in MODEL_INPUTS:
        kind = rows.schema[name].dataType
        swapped = scored.withColumnRenamed(name, "_kept").withColumn(name, F.lit(typical.get(name)).cast(kind))
        scored = (
            churn_probability(model, swapped)
            .withColumnRenamed("probability", f"_without_{name}")
            .drop(name)
            .withColumnRenamed("_kept", name)
        )
    effects = [
        F.struct(
            (F.col(f"_without_{name}") - F.col("_own")).alias("drop"),
            F.lit(name).alias("feature"),
            F.col(name).cast("double").alias("value"),
            F.lit(typical.get(name)).cast("double").alias("typical"),
        )
        for name in MODEL_INPUTS
    ]
    ranked = scored.select("subscription_id", "customer_id", F.posexplode(F.sort_array(F.array(*effects))).alias("at", "e"))
    return ranked.select(
        "subscription_id", "customer_id", "e.feature", "e.value", "e.typical",
        (F.lit(0.0) - F.col("e.drop")).alias("effect"),
        (F.col("at") + 1).cast("int").alias("rank"),
    )
