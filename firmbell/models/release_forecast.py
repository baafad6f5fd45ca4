"""Predicts which products will get a release soon, to prioritize the crawl and forecast email volume."""

from datetime import UTC, datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmbell.functions.dates import DAY, epoch_micros
from firmbell.models.training import train_and_score
from firmbell.plans.releases import dated_sightings
from firmbell.sources.scratch import checkpoint
from firmbell.sources.warehouse import Warehouse

FORECAST_CUTOFF = datetime(2025, 9, 1, tzinfo=UTC)
HORIZON_DAYS = 30

# Release cadence features, derived from a product's release count, the days they span, and the days since the latest.
FEATURES = {
    "mean_gap": "if(releases > 1, ln(1 + span / (releases - 1)), 0)",
    "single_release": "double(releases = 1)",
    "release_rate": "ln(releases / (span + waited + 30))",
    "silence": "ln(1 + waited)",
    "ripeness": "if(releases > 1, least(waited / span * (releases - 1), 1), 0)",
}


def build_release_features(
    sightings: DataFrame, cutoff: datetime, horizon_days: int
) -> DataFrame:
    """Build point-in-time product features at the cutoff (``periods_ago`` 0) and the start of each earlier period.

    Features use only sightings from before that time. The ``released`` label marks a release in the following period.
    """
    horizon_micros = horizon_days * DAY
    horizon_end = epoch_micros(cutoff) + horizon_micros - 1
    as_of_filter = "FILTER (WHERE seen < now)"
    return (
        dated_sightings(sightings)
        .groupBy("product_id", F.expr("unix_date(release_date) AS day"))
        .agg(F.expr("unix_micros(min(seen_at)) AS seen"))
        .filter(f"seen <= {horizon_end}L")
        .selectExpr(
            "*",
            f"explode(sequence(0, ({horizon_end}L - seen) div {horizon_micros}L)) AS periods_ago",
        )
        .selectExpr(
            "*", f"{epoch_micros(cutoff)}L - periods_ago * {horizon_micros}L AS now"
        )
        .groupBy("product_id", "periods_ago", F.expr(f"now div {DAY}L AS today"))
        .agg(
            F.expr(f"count(*) {as_of_filter} AS releases"),
            F.expr(f"min(day) {as_of_filter} AS first_day"),
            F.expr(f"max(day) {as_of_filter} AS last_day"),
            F.expr("max(day) AS last_day_afterwards"),
        )
        .filter("releases > 0")
        .selectExpr(
            "*",
            "last_day - first_day AS span",
            "greatest(today - last_day, 0) AS waited",
        )
        .selectExpr(
            "product_id",
            "periods_ago",
            "date_from_unix_date(last_day) AS last_release",
            "last_day_afterwards > last_day AS released",
            *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
        )
    )


def release_likelihood_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = FORECAST_CUTOFF,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Train on sightings before the cutoff, and score each product's probability of a release within the horizon."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    features_df = checkpoint(
        build_release_features(
            warehouse.read("release_sightings"), cutoff, horizon_days
        )
    )
    # The solver makes many passes over its input, so collapse identical examples into one weighted row.
    train_df = (
        features_df.filter("periods_ago > 0")
        .groupBy(*FEATURES, F.expr("double(released) AS label"))
        .count()
    )
    # Add one all-zero example per label so the fit is well defined even if the log does not yet contain both.
    prior_df = spark.range(2, numPartitions=1).selectExpr(
        *(f"0D AS {name}" for name in FEATURES), "double(id)", "1L"
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LogisticRegression(weightCol="count", regParam=0.01, maxIter=500),
        ]
    )
    scoring_df = features_df.filter("periods_ago = 0").drop("periods_ago")
    predictions = train_and_score(
        warehouse,
        "release_model",
        pipeline,
        checkpoint(train_df.union(prior_df)),
        scoring_df,
        "released",
        "release_score",
    )
    return predictions.select("product_id", "last_release", "released", "release_score")
