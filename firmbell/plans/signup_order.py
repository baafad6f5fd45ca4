"""Determine which signups insert a row when rows can also be inserted and deleted by id.

A signup inserts a row if none exists for its address. That depends on the outcome of earlier signups, and a signup that
claims an id can also free another address. However, each candidate row's end position has known bounds, and running
aggregates over those bounds resolve nearly every signup. Only the first signup after a possible deletion by id can
remain ambiguous. These few are replayed in time order, in independent groups that share no address or id.
"""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmbell.operators.components import connected_components
from firmbell.operators.joins import flag_matching, semi_join, lookup_join
from firmbell.operators.ordering import Running, with_running_aggregates
from firmbell.plans.steps import NEVER
from firmbell.sources.scratch import checkpoint

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VERSIONS_PER_BATCH = 2**13


def _with_bounds_applied(candidates: DataFrame, may_be_skewed: bool) -> DataFrame:
    """Add the ``adds`` flag to the candidate rows, leaving it null where the bounds are inconclusive."""
    possible_deletions = candidates.filter(
        f"row.email IS NOT NULL AND may_end < {NEVER}"
    ).selectExpr("row.email AS address", "may_end AS position", "ends AS open_until")
    # Rows with a null email cannot conflict with a signup, so each gets its own partition key.
    timeline = candidates.selectExpr("*", "row.email AS address").unionByName(
        possible_deletions, allowMissingColumns=True
    )
    timeline = timeline.withColumn(
        "address", F.expr("coalesce('email ' || address, string(version))")
    )
    aggregates = {
        "maybe_taken_until": Running("max", "ends"),
        "taken_until": Running("max", "if(action = 'put', may_end, NULL)"),
        "last_signup": Running("max", "if(action <> 'put', position, NULL)"),
        "last_opening": Running("max", "open_until"),
    }
    adds_expr = """CASE WHEN action = 'put' OR coalesce(maybe_taken_until < position, true) THEN true
                   WHEN taken_until >= position THEN false
                   WHEN last_signup IS NOT NULL AND coalesce(last_opening < last_signup, true) THEN false END AS adds"""
    aggregated = with_running_aggregates(
        timeline, "address", ["position", "open_until"], aggregates, may_be_skewed
    )
    return checkpoint(
        aggregated.filter("version IS NOT NULL").selectExpr(
            *candidates.columns, adds_expr
        )
    )


def _replay_group(records: Iterable[dict]) -> Iterator[int]:
    """Replay one group's time-ordered records, yielding the version of each ambiguous signup that inserts a row."""
    rows_by_email = defaultdict(dict)
    emails_by_id = defaultdict(set)
    for record in records:
        subscriber_id, email, position = (
            record["id"],
            record["email"],
            tuple(record["position"].values()),
        )
        if record["adds"] is None:
            rows_by_email[email] = {
                row_id: end
                for row_id, end in rows_by_email[email].items()
                if end > position
            }
            if rows_by_email[email]:
                continue
            yield record["version"]
        if record["action"] == "claim":
            for previous_email in emails_by_id.pop(subscriber_id, ()):
                rows_by_email[previous_email].pop(subscriber_id, None)
        rows_by_email[email][subscriber_id] = tuple(record["ends"].values())
        emails_by_id[subscriber_id].add(email)


def _replay_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    groups = groupby(
        (record for batch in batches for record in batch.to_pylist()),
        itemgetter("tangle"),
    )
    for versions in batched(
        (version for _, group in groups for version in _replay_group(group)),
        _VERSIONS_PER_BATCH,
    ):
        yield pa.record_batch({"version": pa.array(versions, pa.int64())})


def _resolve_ambiguous_signups(
    candidates: DataFrame, has_id_conflicts: bool
) -> DataFrame:
    """Return the versions of the ambiguous signups that insert a row.

    The ``stay`` key identifies an address between two deletions by email, which keeps groups small even if the address
    is repeatedly added and deleted.
    """
    key_exprs = ("row.id", "row.email", "to_json(struct(row.email, leaves)) AS stay")
    eligible = candidates.filter(
        "adds IS NOT FALSE AND (action <> 'put' OR may_end < ends)"
    )
    eligible = eligible.selectExpr(
        "version", "position", "action", "may_end", "ends", "adds", *key_exprs
    )
    replay_rows = semi_join(
        eligible, eligible.filter("adds IS NULL"), "stay"
    ).withColumn("tangle", F.col("stay"))
    if has_id_conflicts:
        conflicting_claims = semi_join(
            eligible.filter("action = 'claim'"),
            replay_rows.filter("may_end < ends"),
            "id",
        )
        replay_rows = checkpoint(
            replay_rows.drop("tangle").union(conflicting_claims).distinct()
        )
        components = connected_components(
            replay_rows.selectExpr(
                "stay AS one", "coalesce('id ' || id, stay) AS other"
            )
        )
        replay_rows = lookup_join(
            replay_rows, components.toDF("stay", "tangle"), "stay"
        )
    sorted_rows = replay_rows.repartition("tangle").sortWithinPartitions(
        "tangle", "position"
    )
    return sorted_rows.mapInArrow(_replay_groups, "version bigint")


def resolve_signups(
    candidates: DataFrame, may_be_skewed: bool = True
) -> tuple[DataFrame, bool]:
    """Return the candidate rows with inserts flagged in ``adds``, and whether a claim may have replaced any of them.

    Each row is identified by its ``version``. ``may_end`` and ``ends`` are the earliest and latest positions at which
    it can be removed, and ``leaves`` is the position of the next deletion by email for its address.
    """
    candidates = _with_bounds_applied(candidates, may_be_skewed)
    has_ambiguous, has_id_conflicts = candidates.selectExpr(
        "count_if(adds IS NULL) > 0", "count_if(may_end < ends) > 0"
    ).first()
    if has_ambiguous:
        flagged = flag_matching(
            candidates,
            _resolve_ambiguous_signups(candidates, has_id_conflicts),
            "version",
            "walked_in",
        )
        candidates = checkpoint(
            flagged.withColumn("adds", F.coalesce("adds", "walked_in")).drop(
                "walked_in"
            )
        )
    return candidates, has_id_conflicts
