"""Point-in-time joins of events to the SCD Type 2 dimension version valid at the event time."""

from enum import Enum, auto

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tutormart.operators.lookup import MAX_BROADCAST_BYTES, row_size_expr
from tutormart.operators.ordered import Timeline
from tutormart.storage.scratch import materialize

# A broadcast join compares each event with every version that shares its join key. Above this
# limit, the month of valid_from is added to the join key.
MAX_VERSIONS_PER_JOIN_KEY = 256

_VALIDITY_COLUMNS = ("valid_from", "valid_to")


class JoinStrategy(Enum):
    """Execution strategy for a point-in-time join. All strategies return the same rows."""

    BROADCAST = auto()
    BROADCAST_BY_MONTH = auto()
    TIMELINE = auto()


def point_in_time_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    time: str,
    strategy: JoinStrategy | None = None,
) -> DataFrame:
    """Left join version attributes to events on ``key`` and ``valid_from <= time < valid_to``.

    A null ``valid_to`` is open-ended. Versions of a key must not overlap, so that each event is
    returned exactly once, with null attributes if no version matches. Pass ``strategy`` to reuse a
    result of ``choose_join_strategy``; by default it is computed from ``versions``.
    """
    join_fn = {
        JoinStrategy.BROADCAST: _broadcast_join,
        JoinStrategy.BROADCAST_BY_MONTH: _broadcast_join_by_month,
        JoinStrategy.TIMELINE: _timeline_join,
    }[strategy or choose_join_strategy(versions, key)]
    attributes = [
        column for column in versions.columns if column not in (key, *_VALIDITY_COLUMNS)
    ]
    return join_fn(events, versions, key, time, attributes)


def choose_join_strategy(versions: DataFrame, key: str) -> JoinStrategy:
    """Choose a strategy by size and versions per key. Size alone decides whether to broadcast."""
    size_bytes, max_versions_per_key = (
        versions.groupBy(key)
        .agg(
            F.expr(f"sum({row_size_expr(versions)}) AS size"),
            F.expr("count(*) AS versions"),
        )
        .selectExpr("coalesce(sum(size), 0)", "coalesce(max(versions), 0)")
        .first()
    )
    if size_bytes > MAX_BROADCAST_BYTES:
        return JoinStrategy.TIMELINE
    exceeds_version_limit = max_versions_per_key > MAX_VERSIONS_PER_JOIN_KEY
    return (
        JoinStrategy.BROADCAST_BY_MONTH
        if exceeds_version_limit
        else JoinStrategy.BROADCAST
    )


def _broadcast_join(
    events: DataFrame, versions: DataFrame, key: str, time: str, attributes: list[str]
) -> DataFrame:
    versions = versions.selectExpr(
        f"{key} AS _key", "valid_from AS _from", "valid_to AS _to", *attributes
    )
    join_condition = F.expr(
        f"{key} = _key AND _from <= {time} AND (_to IS NULL OR {time} < _to)"
    )
    return events.join(F.broadcast(versions), join_condition, "left").drop(
        "_key", "_from", "_to"
    )


def _broadcast_join_by_month(
    events: DataFrame, versions: DataFrame, key: str, time: str, attributes: list[str]
) -> DataFrame:
    """Join each event to the monthly bucket of versions spanning it, then to a version within."""
    month_expr = f"struct({key} AS key, trunc(CAST(valid_from AS DATE), 'month') AS month) AS _month"
    versions = versions.selectExpr("*", month_expr)
    month_ranges = versions.groupBy(key, "_month").agg(
        F.expr("min(valid_from) AS valid_from"),
        F.expr("if(every(valid_to IS NOT NULL), max(valid_to), NULL) AS valid_to"),
    )
    bucketed_events = _broadcast_join(events, month_ranges, key, time, ["_month"])
    return _broadcast_join(bucketed_events, versions, "_month", time, attributes).drop(
        "_month"
    )


def _timeline_join(
    events: DataFrame, versions: DataFrame, key: str, time: str, attributes: list[str]
) -> DataFrame:
    """Union events and versions, sort by time and forward-fill the latest version onto each event.

    The cost stays linear even if one skewed key has most of the events and most of the versions.
    """
    version_starts = versions.filter(
        "valid_to IS NULL OR valid_from < valid_to"
    ).selectExpr(
        key,
        f"valid_from AS {time}",
        f"struct(valid_to, {', '.join(attributes)}) AS _opened",
    )
    # Version rows have a null hash, so they sort before events with the same timestamp.
    hashed_events = events.withColumn("_hash", F.expr("hash(*)"))
    combined = materialize(
        hashed_events.unionByName(version_starts, allowMissingColumns=True)
    )
    timeline = Timeline([key], time, tie_break=["_hash"])
    is_match = f"{key} IS NOT NULL AND (_version.valid_to IS NULL OR {time} < _version.valid_to)"
    return (
        timeline.with_last_before(combined, "_version", "_opened")
        .filter("_opened IS NULL")
        .selectExpr(
            *events.columns,
            *[f"if({is_match}, _version.{a}, NULL) AS {a}" for a in attributes],
        )
    )
