"""Learn which patients will be high-cost in their feed's next batch.

Time decides what is learnt from what: each feed's latest batch is scored, the
one before it, whose outcome is known by now, tests the model, and all earlier
ones train it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What is known of a patient at the end of a batch.
FEATURES = {
    "paid": "log1p(greatest(total_paid_amount, 0))",
    "claims": "log1p(claim_count)",
    "inpatient_claims": "log1p(inpatient_claim_count)",
    "high_cost_now": "int(high_cost_flag)",
    "risk": "coalesce(risk_score, 1)",
    "risk_unknown": "int(risk_score is null)",
    "age": "coalesce(age_years, 75)",
    "age_unknown": "int(age_years is null)",
}


@dataclass
class CostModel:
    scores: DataFrame      # per patient of each feed's latest batch: probability of high cost in the next one
    evaluation: DataFrame  # one row: sizes and area under the curve on the test batches


def labelled_patients(patients: DataFrame, manifests: DataFrame) -> DataFrame:
    """Each batch's patients with their features, ``label`` and ``part``.

    ``patients`` is the patient utilization table. The label is 1 if the patient is
    high-cost in the next batch of the feed, 0 if not or if absent from it. Part is
    ``score``, ``test`` or ``train``.
    """
    feed = Window.partitionBy("source_system").orderBy(F.desc("batch_id"))
    batches = patients.select("batch_id").distinct().join(manifests.select("batch_id", "source_system"), "batch_id")
    order = batches.select("batch_id", F.lag("batch_id").over(feed).alias("_next"), F.row_number().over(feed).alias("_age"))
    part = F.when(F.col("_age") == 1, "score").when(F.col("_age") == 2, "test").otherwise("train")
    later = patients.where("high_cost_flag").select(F.col("batch_id").alias("_next"), "patient_id", F.lit(1.0).alias("label"))
    rows = patients.join(order, "batch_id").join(later, ["_next", "patient_id"], "left")
    return rows.select("batch_id", "patient_id", part.alias("part"), F.coalesce("label", F.lit(0.0)).alias("label"),
                       *[F.expr(e).cast("double").alias(f"_{name}") for name, e in FEATURES.items()])


def high_cost_patient_model(rows: DataFrame) -> CostModel:
    """Train on the stored result of ``labelled_patients`` and score the latest batches.

    Without training rows of both kinds there is nothing to learn: the scores are then NULL.
    """
    train, test = rows.where("part = 'train'"), rows.where("part = 'test'")
    sizes = {r.part: r for r in rows.groupBy("part").agg(F.count("*").alias("n"), F.sum("label").alias("high")).collect()}
    latest = rows.where("part = 'score'")
    both = lambda part: part in sizes and 0 < sizes[part].high < sizes[part].n
    if both("train"):
        vector = VectorAssembler(inputCols=[f"_{name}" for name in FEATURES], outputCol="_features")
        model = Pipeline(stages=[vector, LogisticRegression(featuresCol="_features", regParam=0.001)]).fit(train)
        scores = model.transform(latest).withColumn("high_cost_probability", vector_to_array("probability")[1])
        area = BinaryClassificationEvaluator().evaluate(model.transform(test)) if both("test") else None
    else:
        scores, area = latest.withColumn("high_cost_probability", F.lit(None).cast("double")), None
    count = lambda part: sizes[part].n if part in sizes else 0
    evaluation = rows.sparkSession.createDataFrame([(count("train"), count("test"), area)], "train_rows bigint, test_rows bigint, test_area_under_curve double")
    return CostModel(scores.select("batch_id", "patient_id", "high_cost_probability"), evaluation)
