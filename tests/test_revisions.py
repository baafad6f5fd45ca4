"""Tests for building the audit trail directly from state transitions."""

from firmbell.plans.revisions import revisions
from firmbell.plans.steps import SUBSCRIBERS, position
from tests.support import (
    to_multiset,
    count_shuffled_rows,
    create_skew_session,
    spy_on_checkpoints,
)


def create_transitions_df(spark, num_steps: int, id_expr: str, weight: int = 1):
    """Create one transition per zero-based ``step``, changing the product of ``id_expr`` from ``step - 1`` to ``step``."""
    before, after = (
        SUBSCRIBERS.row(id=id_expr, mobo=product_expr)
        for product_expr in ("step - 1", "step")
    )
    columns = (position("step"), "'submit'", "'switch'", before, after, str(weight))
    steps_df = spark.range(num_steps).toDF("step")
    return steps_df.selectExpr(*columns).toDF(
        "position", "cause", "action", "before", "after", "weight"
    )


def test_transitions_are_shuffled_once(spark, monkeypatch):
    checkpointed_dfs = spy_on_checkpoints(spark, monkeypatch)
    revisions_df = revisions(
        SUBSCRIBERS, create_transitions_df(spark, 3000, "step % 1000")
    )
    actual = [(row.id, row.revision, row.mobo) for row in revisions_df.collect()]
    assert to_multiset(actual) == to_multiset(
        (str(step % 1000), step // 1000 + 1, str(step)) for step in range(3000)
    )
    assert count_shuffled_rows(revisions_df, *checkpointed_dfs) == 3000


def test_retracted_transitions_produce_no_revisions_for_hot_or_cold_keys(spark):
    session = create_skew_session(spark)
    id_expr = "if(step % 20 = 0, 'quiet', 'hot')"
    revisions_df = revisions(
        SUBSCRIBERS,
        create_transitions_df(session, 100, id_expr).union(
            create_transitions_df(session, 10, id_expr, weight=-1)
        ),
    )
    steps_by_id = {
        "quiet": [20, 40, 60, 80],
        "hot": [step for step in range(10, 100) if step % 20],
    }
    assert to_multiset(
        revisions_df.selectExpr(
            "id", "revision", "unix_micros(valid_from)", "unix_micros(valid_until)"
        )
    ) == to_multiset(
        (subscriber_id, revision, *period)
        for subscriber_id, steps in steps_by_id.items()
        for revision, period in enumerate(zip(steps, [*steps[1:], None]), 1)
    )
