"""Publish model prices before any fact table that references them."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tutormart.functions.times import timestamp_literal
from tutormart.marts.dimensions import build_model_dimension
from tutormart.marts.model_history import advance_snapshot
from tutormart.marts.star import Star
from tutormart.operators.lookup import broadcast_if_small
from tutormart.sources.raw import RawTables
from tutormart.storage.table import Table
from tutormart.storage.warehouse import Warehouse


def publish_dim_models(warehouse: Warehouse, snapshot: Table) -> Table:
    """Publish the snapshot and the model dimension, rebuilding the dimension only if stale."""
    snapshot = snapshot.publish()
    dimension = warehouse.table("marts", "dim_models")
    if dimension.notes.get("snapshot_version") != snapshot.version:
        dimension = dimension.overwrite(build_model_dimension(snapshot.read()))
        dimension = dimension.with_notes(snapshot_version=snapshot.version)
    return warehouse.release(dimension)


def publish_prices(raw: RawTables, warehouse: Warehouse) -> Table:
    """Apply new raw extracts to the price history and return the published model dimension."""
    snapshot = advance_snapshot(warehouse.model_history_table(), raw.read("raw_models"))
    return publish_dim_models(warehouse, snapshot)


def build_star_with_published_prices(raw: RawTables, warehouse: Warehouse) -> Star:
    """Build the star schema for a fact load, first publishing every price version it can use."""
    publish_prices(raw, warehouse)
    star = Star(raw, warehouse)
    star.use_history(warehouse.model_history_table())
    return star


def find_messages_to_reprice(
    raw_messages: DataFrame, snapshot: Table, since: datetime
) -> DataFrame:
    """Return raw messages whose price version may have changed in extracts from ``since`` onward.

    A price change is extracted only after it takes effect, so some of the affected messages may
    already be loaded.
    """
    bounds_expr = (
        "stack(2, valid_from, opened_by, valid_to, closed_by) AS (bound, shown_by)"
    )
    repriced_models = (
        snapshot.read()
        .selectExpr("id AS repriced_model", bounds_expr)
        .filter(F.col("shown_by") >= timestamp_literal(since))
        .groupBy("repriced_model")
        .agg(F.min("bound").alias("repriced_from"))
    )
    is_affected = (
        "model_id = repriced_model AND nvl(created_at, extracted_at) >= repriced_from"
    )
    return raw_messages.join(
        broadcast_if_small(repriced_models), F.expr(is_affected), "left_semi"
    )
