"""Learned and fitted estimates: lead scoring and next-month sales per store.

**Lead scoring.** Resolved approved leads (current version sold or lost)
train a logistic regression with Spark ML; every open approved lead is
scored with its probability of reaching a sale. Categorical answers and the
store are hashed into a fixed-width sparse vector (no vocabulary is built,
so nothing grows on the driver with the number of stores or answers), next
to the farm area and the lead's field-visit activity.

**Sales forecast.** Each store's monthly sales history (the latest
correction of each month) is fitted with an ordinary least-squares trend by
the built-in ``regr_slope`` / ``regr_intercept`` aggregates, blended with the
mean of its last three months; one grouped pass, no per-store model object.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salespulse.functions.months import MONTHS, month_number
from salespulse.functions.numbers import parse_number
from salespulse.operators.funnel import DEFAULT_STAGES, FunnelStages
from salespulse.operators.history import current_records

LOST_STAGE = "Perdido"
CATEGORICAL_FEATURES = ("store", "customer_type", "product_interest", "payment_type", "lead_source")
NUMERIC_FEATURES = ("hectares_value", "hectares_missing", "n_visits", "visit_potential", "n_crops")
HASH_FEATURES = 1 << 18
RECENT_MONTHS = 3


def lead_features(crm: DataFrame, visits: DataFrame, stages: FunnelStages = DEFAULT_STAGES) -> DataFrame:
    """Approved current leads with model features and ``label`` (1 sold, 0 lost, null open)."""
    current = current_records(crm).where(F.col("approval") == stages.approved)
    activity = (
        visits.where(F.col("lead_id").isNotNull())
        .dropDuplicates(["visit_id"])
        .groupBy("lead_id")
        .agg(
            F.count(F.lit(1)).cast("double").alias("n_visits"),
            F.sum(parse_number("potential", 0.0)).alias("visit_potential"),
        )
    )
    hectares = parse_number("hectares")
    label = F.when(F.col("stage") == stages.sale, F.lit(1.0)).when(F.col("stage") == LOST_STAGE, F.lit(0.0))
    return (
        current.join(activity, on="lead_id", how="left")
        .select(
            "lead_id",
            "stage",
            *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in CATEGORICAL_FEATURES],
            F.coalesce(hectares, F.lit(0.0)).alias("hectares_value"),
            hectares.isNull().cast("double").alias("hectares_missing"),
            F.coalesce("n_visits", F.lit(0.0)).alias("n_visits"),
            F.coalesce("visit_potential", F.lit(0.0)).alias("visit_potential"),
            F.coalesce(F.size(F.split(F.col("crops"), ",")), F.lit(0)).cast("double").alias("n_crops"),
            label.alias("label"),
        )
    )


def lead_model_pipeline(reg_param: float = 0.01, max_iter: int = 50) -> Pipeline:
    hasher = FeatureHasher(
        inputCols=[*CATEGORICAL_FEATURES, *NUMERIC_FEATURES],
        categoricalCols=list(CATEGORICAL_FEATURES),
        outputCol="features",
        numFeatures=HASH_FEATURES,
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[hasher, lr])


def fit_lead_model(features: DataFrame) -> PipelineModel:
    """Fit on resolved leads (those with a label)."""
    return lead_model_pipeline().fit(features.where(F.col("label").isNotNull()))


def score_leads(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``(lead_id, store, stage, sale_probability)`` for the given leads."""
    scored = model.transform(features)
    return scored.select(
        "lead_id",
        F.when(F.col("store") != "", F.col("store")).alias("store"),
        "stage",
        vector_to_array("probability")[1].alias("sale_probability"),
    )


def lead_scoring(crm: DataFrame, visits: DataFrame, stages: FunnelStages = DEFAULT_STAGES) -> DataFrame:
    """Score every open approved lead (current stage neither sold nor lost).

    The fit persists its own training instances for the optimiser's passes
    and releases them afterwards, so nothing stays pinned in memory.
    """
    features = lead_features(crm, visits, stages)
    model = fit_lead_model(features)
    return score_leads(model, features.where(F.col("label").isNull()))


def monthly_sales(clean: DataFrame) -> DataFrame:
    """``(store, year, month_no, t, sales)``: one value per store and month, the latest correction."""
    return (
        clean.where(F.col("store").isNotNull())
        .withColumn("month_no", month_number("month", MONTHS))
        .where(F.col("month_no").isNotNull())
        .groupBy("store", "year", "month_no")
        .agg(F.max_by("sales", "row_no").alias("sales"))
        .withColumn("t", (F.col("year") * 12 + F.col("month_no") - 1).cast("long"))
    )


def store_sales_forecast(clean: DataFrame) -> DataFrame:
    """Next-month sales per store: half the fitted linear trend, half the recent mean, never below 0."""
    monthly = monthly_sales(clean)
    recent_w = Window.partitionBy("store").orderBy(F.desc("t"))
    ranked = monthly.withColumn("_recent", F.row_number().over(recent_w))
    fitted = ranked.groupBy("store").agg(
        F.count(F.lit(1)).alias("n_months"),
        F.max("t").alias("last_t"),
        F.regr_slope("sales", "t").alias("slope"),
        F.regr_intercept("sales", "t").alias("intercept"),
        F.avg(F.when(F.col("_recent") <= RECENT_MONTHS, F.col("sales"))).alias("recent_mean"),
    )
    next_t = F.col("last_t") + 1
    trend = F.coalesce(F.col("intercept") + F.col("slope") * next_t, F.col("recent_mean"))
    forecast = F.greatest(F.lit(0.0), F.lit(0.5) * trend + F.lit(0.5) * F.col("recent_mean"))
    return fitted.select(
        "store",
        (F.floor(next_t / 12)).cast("int").alias("year"),
        (next_t % 12 + 1).cast("int").alias("month_no"),
        forecast.alias("forecast_sales"),
        F.coalesce("slope", F.lit(0.0)).alias("trend_per_month"),
        F.col("recent_mean"),
        F.col("n_months").cast("long"),
    )
