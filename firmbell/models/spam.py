"""Scores signups for spam, so that bots which leave the honeypot field empty can also be detected."""

from datetime import UTC, datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession

from firmbell.functions.addresses import is_email, request_key
from firmbell.functions.dates import HOUR, epoch_micros, period_index
from firmbell.models.training import train_and_score
from firmbell.operators.joins import lookup_join
from firmbell.sources.scratch import checkpoint
from firmbell.sources.warehouse import Warehouse

TRAINING_CUTOFF = datetime(2025, 9, 22, tzinfo=UTC)

# Model features for a signup. The honeypot field is used only for the label.
SIGNUP_FEATURES = {
    "domain": "lower(substring_index(address, '@', -1))",
    "digits": "least(regexp_count(address, '[0-9]'), 8)",
    "separators": "least(regexp_count(substring_index(address, '@', 1), '[._+-]'), 3)",
    "complete": "well_formed AND product <> ''",
    "time_of_day": "pmod(hour, 24) div 3",
    "client_pace": "least(int(log2(coalesce(client_submits, 1))), 6)",
}
_NUM_FEATURE_BUCKETS = 2**12


def build_signup_features(events: DataFrame) -> DataFrame:
    """Return event_id, ts, the ``is_spam`` label and a ``traits`` array (e.g. 'digits=7') per distinct submission."""
    submissions = checkpoint(
        events.filter("kind = 'submit'")
        .selectExpr(
            "event_id",
            "ts",
            "address",
            "product",
            "ip",
            "(honeypot <> '') IS TRUE AS is_spam",
        )
        .distinct()
        .withColumns({"client": request_key("ip"), "hour": period_index("ts", HOUR)})
        .withColumn("well_formed", is_email("address"))
    )
    repeat_clients = (
        submissions.groupBy("client", "hour")
        .count()
        .filter("count > 1")
        .withColumnRenamed("count", "client_submits")
    )
    features_sql = ", ".join(
        f"concat_ws('=', '{name}', string({expr}))"
        for name, expr in SIGNUP_FEATURES.items()
    )
    with_hourly_counts = lookup_join(submissions, repeat_clients, ["client", "hour"])
    return with_hourly_counts.selectExpr(
        "event_id", "ts", "is_spam", f"array({features_sql}) AS traits"
    )


def spam_signup_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on signups before the cutoff, using the honeypot as the label, and score all signups from then on.

    Naive Bayes trains in a single pass by summing counts. Its scores rank well but are overconfident.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    signups = build_signup_features(warehouse.read("subscription_events"))
    before_cutoff = f"unix_micros(ts) < {epoch_micros(cutoff)}L"
    # Add one blank example per label to smooth the prior and keep both labels present if the log contains only one.
    prior_df = spark.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "array('') AS traits"
    )
    train_df = (
        signups.filter(before_cutoff)
        .selectExpr("double(is_spam) AS label", "traits")
        .union(prior_df)
    )
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_NUM_FEATURE_BUCKETS
    )
    pipeline = Pipeline(stages=[hashing_tf, NaiveBayes()])
    scoring_df = signups.filter(f"NOT {before_cutoff}")
    predictions = train_and_score(
        warehouse, "spam_model", pipeline, train_df, scoring_df, "is_spam", "spam_score"
    )
    return predictions.select("event_id", "is_spam", "spam_score")
