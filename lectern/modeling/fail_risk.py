"""Fail-risk model: predict a final grade of F from a student's work.

Features summarise each student's assignment percentages and missing work
(:mod:`lectern.modeling.features`); the label is a final grade of ``F`` in
any case. A logistic regression is trained with Spark ML on courses whose
hash falls in the training share and scored on every student, so a course
is never split between training and evaluation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.modeling.features import FEATURE_COLUMNS, student_features
from lectern.operators.gradebook import Gradebooks
from lectern.session import work_root
from lectern.sources.tables import Tables

# Share of courses (by hash of course_id) used for training.
TRAIN_SHARE = 0.7
# Probability above which a student is flagged.
FLAG_THRESHOLD = 0.5


def labelled_students(gb: Gradebooks) -> DataFrame:
    """Students with features, an F label when graded, and a course-level split."""
    feats = student_features(gb.scores, gb.assignments)
    st = gb.students.select("course_id", "gradebook_id", "row_no", "student", "final_grade", "has_final_grade")
    out = st.join(feats, ["gradebook_id", "row_no"])
    label = F.when(
        F.col("has_final_grade") & F.col("final_grade").isNotNull(),
        F.coalesce(F.upper("final_grade") == "F", F.lit(False)).cast("double"),
    )
    bucket = F.pmod(F.xxhash64(F.col("course_id")), F.lit(1000)) / 1000.0
    return out.withColumn("label", label).withColumn(
        "split", F.when(bucket < TRAIN_SHARE, F.lit("train")).otherwise(F.lit("test"))
    )


def train(students: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fits scaler and logistic regression on graded training students."""
    train_rows = students.filter((F.col("split") == "train") & F.col("label").isNotNull())
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50),
    ])
    return pipeline.fit(train_rows)


def score(model: PipelineModel, students: DataFrame) -> DataFrame:
    """Risk of F per student record, with the flag at the threshold."""
    scored = model.transform(students)
    risk = vector_to_array("probability")[1]
    return scored.select(
        "course_id", "gradebook_id", "row_no", "student", "split", "label",
        risk.alias("risk"), (risk >= FLAG_THRESHOLD).alias("flagged"),
    )


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve on graded students of held-out courses."""
    test = scored.filter((F.col("split") == "test") & F.col("label").isNotNull())
    return BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(test)


def fail_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk of a final F for every student record, from a model trained on the tables."""
    tables = Tables(spark, tables_dir)
    gb = Gradebooks(tables.gradebook_files, tables.gradebook_rows)
    work_root(spark)
    students = labelled_students(gb).checkpoint()
    model = train(students)
    return score(model, students).select(
        "course_id", "gradebook_id", "row_no", "student", "split",
        F.col("label").cast("boolean").alias("is_f"), "risk", "flagged",
    )
