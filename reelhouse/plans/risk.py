"""Late-return risk: learn from returned rentals, score the open ones.

Features are built with joins and aggregations; the model is Spark ML's
logistic regression (distributed L-BFGS), so training scales with the data.
A customer's own lateness history is a feature.  It counts returns of earlier
months only, so no row sees its own outcome or a later one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.expressions import add_days, whole_days
from reelhouse.operators.relational import scalar
from reelhouse.sources.store import materialize
from reelhouse.sources.tables import Tables

FEATURES = ["rental_duration", "rental_rate", "length", "replacement_cost", "rental_hour", "rental_dow",
            "customer_late_rate", "customer_returns", "active"]

# Late rate assumed of a customer without returns, and how many returns it weighs as much as.
PRIOR_RATE = 0.5
PRIOR_WEIGHT = 10.0

AS_OF = "2025-12-31 23:59:59"


def rental_facts(t: Tables, as_of: str) -> DataFrame:
    """Current rentals up to ``as_of`` joined to film and renter.

    ``returned`` tells whether the copy was back by then, ``settled`` whether
    its time had run out, so that ``late`` is certain.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    film = t["film"].select("film_id", "rental_duration", F.col("rental_rate").cast("double").alias("rental_rate"),
                            F.col("length").cast("double").alias("length"),
                            F.col("replacement_cost").cast("double").alias("replacement_cost"))
    base = (
        t.current("rental").join(t["inventory"].select("inventory_id", "film_id"), "inventory_id")
        .join(film, "film_id")
        .join(t["renter"].select("customer_id", F.col("activebool").cast("double").alias("active")),
              "customer_id", "left")
    )
    returned = F.coalesce(F.col("return_date") <= now, F.lit(False))
    back = F.when(returned, F.col("return_date")).otherwise(now)
    return base.where(F.col("rental_date") <= now).select(
        "rental_id", "customer_id", "inventory_id", "rental_date", "return_date",
        F.col("rental_duration").cast("double").alias("rental_duration"),
        "rental_rate", "length", "replacement_cost",
        F.coalesce("active", F.lit(0.0)).alias("active"),
        F.hour("rental_date").cast("double").alias("rental_hour"),
        F.dayofweek("rental_date").cast("double").alias("rental_dow"),
        returned.alias("returned"),
        (whole_days("rental_date", now) > F.col("rental_duration")).alias("settled"),
        (whole_days("rental_date", back) > F.col("rental_duration")).cast("double").alias("late"),
        add_days("rental_date", "rental_duration").alias("due_date"),
    )


def with_customer_history(facts: DataFrame) -> DataFrame:
    """Add each customer's smoothed late rate over the copies returned in earlier months.

    Returns are summed per customer and month first, so the running sums see a
    few months per customer, and a busy customer's rentals join on many keys.
    """
    def month(c: str) -> Column:
        return (F.year(c) * 12 + F.month(c)).alias("month")

    returns = facts.where("returned").select("customer_id", month("return_date"), F.lit(1.0).alias("n"), "late")
    asked = facts.select("customer_id", month("rental_date"), F.lit(0.0).alias("n"), F.lit(0.0).alias("late"))
    monthly = returns.unionByName(asked).groupBy("customer_id", "month").agg(F.sum("n").alias("n"), F.sum("late").alias("late_n"))
    before = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    n, late = (F.coalesce(F.sum(c).over(before), F.lit(0.0)) for c in ("n", "late_n"))
    history = monthly.select("customer_id", "month", n.alias("customer_returns"), (
        (late + PRIOR_RATE * PRIOR_WEIGHT) / (n + PRIOR_WEIGHT)).alias("customer_late_rate"))
    return facts.withColumn("month", month("rental_date")).join(history, ["customer_id", "month"], "left").drop("month").fillna(
        {"customer_returns": 0.0, "customer_late_rate": PRIOR_RATE})


def rental_features(t: Tables, as_of: str = AS_OF) -> DataFrame:
    """Current rentals with model features, written once for the passes of training and scoring."""
    return materialize(with_customer_history(materialize(rental_facts(t, as_of), "rental_facts")), "rental_features")


def late_model_stages() -> tuple[Imputer, VectorAssembler, LogisticRegression]:
    """Imputer for missing lengths, feature assembly, and the regression.

    The regression standardizes features internally (its penalty applies in
    standardized space) and reports coefficients on the original scale, so no
    separate scaling stage or pass is needed.
    """
    imputer = Imputer(inputCols=["length"], outputCols=["length_filled"], strategy="mean")
    cols = [c if c != "length" else "length_filled" for c in FEATURES]
    assembler = VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="late", maxIter=25, regParam=0.001,
                            standardization=True)
    return imputer, assembler, lr


def train_late_model(returned: DataFrame) -> PipelineModel:
    """Fit the model on rentals whose outcome is known.

    Only the assembled feature vector and the label are kept (in memory,
    spilling to disk) for the regression's passes, so each L-BFGS step reads
    two narrow columns instead of re-deriving the features from the wide rows.
    """
    imputer, assembler, lr = late_model_stages()
    imputer_model = imputer.fit(returned)
    training = assembler.transform(imputer_model.transform(returned)).select("features", "late")
    training = training.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return PipelineModel(stages=[imputer_model, assembler, lr.fit(training)])
    finally:
        training.unpersist()


def logit_column(model: PipelineModel) -> Column:
    """The fitted model as one column expression: intercept + sum(w_i * x_i).

    Scoring with a plain expression keeps it inside whole-stage code
    generation, and the task closures do not carry the fitted model objects.
    """
    imputer, _, lr = model.stages
    mean_length = imputer.surrogateDF.first()["length"]
    cols = [F.coalesce(F.col(c), F.lit(mean_length)) if c == "length" else F.col(c) for c in FEATURES]
    terms = [F.lit(float(lr.intercept))]
    for c, w in zip(cols, lr.coefficients.toArray()):
        if w != 0.0:
            terms.append(F.coalesce(c.cast("double"), F.lit(0.0)) * F.lit(float(w)))
    return reduce(lambda x, y: x + y, terms)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """rows with ``late_probability`` (the model's probability of a late return)."""
    return rows.withColumn("late_probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-logit_column(model))))


def evaluate_late_model(spark: SparkSession, source, test_fraction: float = 0.2, as_of: str = AS_OF) -> dict:
    """Area under the ROC curve and accuracy on the latest rentals, against the majority-class baseline.

    The model learns from rentals settled before the first rental of the test
    starts, so no label of the test reaches it.
    """
    feats = rental_features(Tables.of(spark, source), as_of).where("settled")
    start = F.lit(scalar(feats, F.percentile_approx("rental_date", 1 - test_fraction)))
    train = feats.where(whole_days("rental_date", start) > F.col("rental_duration"))
    test = feats.where(F.col("rental_date") >= start)
    model = train_late_model(train)
    scored = score(model, test).withColumn("score", F.col("late_probability"))
    auc = BinaryClassificationEvaluator(labelCol="late", rawPredictionCol="score").evaluate(scored)
    acc = scalar(scored, F.avg(((F.col("late_probability") >= 0.5).cast("double") == F.col("late")).cast("double")))
    base = scalar(test, F.avg("late"))
    return {"auc": auc, "accuracy": acc, "baseline_accuracy": max(base, 1 - base)}


def late_return_risk(spark: SparkSession, source, as_of: str = AS_OF) -> DataFrame:
    """Rentals still out at ``as_of`` by the probability that they come back late, riskiest first.

    A rental whose time has run out is certain to be late: ``overdue``, with a probability of 1.
    """
    feats = rental_features(Tables.of(spark, source), as_of)
    model = train_late_model(feats.where("settled"))
    open_rows = score(model, feats.where("NOT returned"))
    return open_rows.select(
        "rental_id", "customer_id", "inventory_id", "rental_date", "due_date",
        F.when(F.col("settled"), 1.0).otherwise(F.col("late_probability")).alias("late_probability"),
        F.col("settled").alias("overdue")).orderBy(F.desc("late_probability"), "rental_id")
