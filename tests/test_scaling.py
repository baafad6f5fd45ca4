"""Check physical plans for scalability problems that results on small tables cannot reveal."""

import re
from functools import cache

import pytest
from pyspark.sql import functions as F

from firmbell.cli import discover_entry_points
from firmbell.operators.joins import lookup_join
from firmbell.sources import scratch
from tests.support import create_session

ENTRY_POINTS = discover_entry_points()


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that plans queries as if the tables were too large to broadcast."""
    return create_session(
        spark,
        spark__sql__autoBroadcastJoinThreshold=-1,
        spark__sql__shuffle__partitions=16,
        spark__sql__adaptive__forceOptimizeSkewedJoin=False,
        spark__sql__adaptive__advisoryPartitionSizeInBytes="16k",
        spark__sql__adaptive__skewJoin__skewedPartitionThresholdInBytes="16k",
        spark__sql__maxMetadataStringLength=1000,
    )


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plan(large, data_root):
    """Return a function that collects the physical plans of an entry point's checkpoints and final result."""
    dataframe_cls = type(large.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    @cache
    def collect_plans(name: str, **options) -> str:
        plans = []
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(
                dataframe_cls,
                "checkpoint",
                lambda df: plans.append(get_physical_plan(df))
                or original_checkpoint(df),
            )
            result_df = ENTRY_POINTS[name](large, str(data_root / "sf0.001"), **options)
        return "\n".join([*plans, get_physical_plan(result_df)])

    return collect_plans


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_to_aggregate_splits_skewed_partition(large, how):
    skewed_df = large.range(60_000, numPartitions=12).selectExpr(
        "md5(string(id)) AS text", "if(id % 3 = 0, 0, id) AS key"
    )
    counts_df = large.range(1000).groupBy(F.expr("id % 500 AS key")).count()
    joined_df = (
        lookup_join(skewed_df, counts_df, "key", how)
        .groupBy("key")
        .agg(F.expr("max(struct(*))"))
    )
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    "name",
    [
        "extract_release",
        "resolve_attempts",
        "page_has_table",
        "crawl_health",
        "dead_pages",
    ],
)
def test_pages_are_parsed_once(plan, name):
    assert plan(name).count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "name",
    [
        "notify_schedule",
        "product_distribution",
        "report_pages",
        "asof_release",
        "stats_base",
        "weekly_signup_funnel",
    ]
    + [
        "browse_search_counts",
        "orphan_name_suggestions",
        "subscribers_by_identifier",
        "daily_send_usage",
    ]
    + [
        "request_limit_job",
        "unconsented_mail",
        "send_recovery_job",
        "pending_changes_job",
    ],
)
def test_plan_has_no_cross_join_or_single_partition_exchange(plan, name):
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop", plan(name))


@pytest.mark.parametrize(
    "name", ["notify_outcomes", "stats_base", "weekly_updates", "newer_release"]
)
def test_catalogue_broadcast_is_not_forced(plan, name):
    assert "Broadcast" not in plan(name)


def test_windows_are_subpartitioned_within_each_day_or_client(plan):
    windows = re.findall(
        r"windowspecdefinition\(.*?ASC", plan("daily_send_usage", limit=5000)
    )
    assert windows and all("_lane" in window for window in windows)
    assert plan("daily_send_usage", limit=5000).count("FileScan") == 1
    assert re.search(
        r"lag\(slot.*? windowspecdefinition\(request_key#\d+, stretch",
        plan("request_limit_job"),
    )


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    assert "ReadSchema: struct<request_id:bigint,ts:timestamp,ip:string>" in plan(
        "over_limit_keys"
    )
    assert "EqualTo(mail_kind,update)" in plan("repeated_notifications")
    assert "EqualTo(file_kind,catalogue)" in plan("merge_catalogues")
    assert plan("merge_catalogues").count("from_json") == 1


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.firmbell.neverSet")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        scratch.checkpoint(spark.range(1))
