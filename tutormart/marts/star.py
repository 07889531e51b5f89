"""Builds all relations of the star schema from one set of raw tables."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart.domain import UNKNOWN_CONVERSATION, UNKNOWN_PLAN_TYPE
from tutormart.functions.keys import UNKNOWN_CONVERSATION_SK, key_of, surrogate_key
from tutormart.functions.times import timestamp_literal
from tutormart.marts import dimensions
from tutormart.marts.fact import (
    FACT_COLUMNS,
    OWNER_COLUMNS,
    PRICE_COLUMNS,
    REVIEW_COLUMNS,
    get_conversation_owners,
    get_latest_messages,
    with_owners,
    with_prices,
    with_reviews,
)
from tutormart.marts.model_history import extend_snapshot_history, build_model_history
from tutormart.operators.history import EXTRACT_COLUMNS, get_history_as_of
from tutormart.operators.key_filter import prefilter_by_keys
from tutormart.operators.lookup import find_hot_keys
from tutormart.operators.point_in_time import JoinStrategy, choose_join_strategy
from tutormart.session import run_concurrently
from tutormart.sources.raw import RawTables
from tutormart.sources.schemas import RAW_TABLES
from tutormart.staging import messages, models, reviews, users
from tutormart.storage.scratch import materialize
from tutormart.storage.table import Table
from tutormart.storage.warehouse import LOAD_DATE, Warehouse

STAGING_RELATIONS = (
    "stg_users",
    "stg_plans",
    "stg_models",
    "stg_conversations",
    "stg_messages",
    "stg_message_reviews",
    "stg_app_reviews",
)
MARTS = ("dim_users", "dim_models", "dim_date", "fct_messages")

Transform = Callable[[DataFrame], DataFrame]


class Star:
    """Lazily derives each relation from the raw tables on first access.

    Register an already stored relation with ``use``, and relations derived afterwards will read
    the stored rows. If a ``warehouse`` is given, its price corrections are applied and its price
    history is extended, so old messages keep their prices after old extracts have expired.
    """

    def __init__(self, raw: RawTables, warehouse: Warehouse | None = None):
        self.raw = raw
        self.spark = raw.spark
        self._snapshot = warehouse.model_history_table() if warehouse else None
        self._corrections = warehouse.price_corrections_table() if warehouse else None
        self._stored: set[str] = set()
        self._staged_messages: Table | None = None

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "Star":
        """Open a star schema on a directory of raw tables or a warehouse with published marts.

        For a warehouse, published marts are read directly, and other relations are derived from
        the raw tables of the last fact load. A mart maintained only by a streaming job is read
        from its live table.
        """
        warehouse = Warehouse(spark, data_dir)
        published = warehouse.tables("live") | warehouse.tables("marts")
        if "fct_messages" not in published:
            return cls(RawTables(spark, data_dir))
        star = cls(
            RawTables(spark, published["fct_messages"].notes["input_dir"]), warehouse
        )
        for name in published.keys() & MARTS:
            star.use(name, published[name].read())
        star.use("fct_messages", star.fact(*FACT_COLUMNS))
        return star

    def __getitem__(self, name: str) -> DataFrame:
        """Return a raw table or derived relation by name."""
        return self.raw.read(name) if name in RAW_TABLES else getattr(self, name)

    def use(self, name: str, stored_df: DataFrame) -> None:
        """Register a stored DataFrame as the source for subsequent reads of a relation."""
        setattr(self, name, stored_df)
        self._stored.add(name)

    def use_staged(self, name: str, table: Table) -> None:
        """Read a staging relation from a table partitioned by load date."""
        self.use(name, table.read().drop(LOAD_DATE))
        if name == "stg_messages":
            self._staged_messages = table

    def use_history(self, snapshot: Table) -> None:
        """Read the price history from a snapshot that already includes all raw extracts."""
        self.use("models_snapshot", self._as_seen(snapshot.read()))

    def copy(self) -> "Star":
        """Return a shallow copy. Calling ``use`` on it does not affect the original."""
        clone = Star(self.raw)
        vars(clone).update(vars(self), _stored=set(self._stored))
        return clone

    def prepare(self, *names: str) -> None:
        """Derive several attributes concurrently, since some run jobs to collect statistics."""
        run_concurrently(
            self.spark, *[partial(self.__getitem__, name) for name in names]
        )

    def is_stored(self, name: str) -> bool:
        """Return whether the relation can be read with a plain table scan."""
        return name in RAW_TABLES or name in self._stored

    @cached_property
    def stg_messages(self) -> DataFrame:
        return messages.stage_messages(self["raw_messages"])

    @cached_property
    def stg_conversations(self) -> DataFrame:
        return messages.stage_conversations(self["raw_conversations"])

    @cached_property
    def stg_users(self) -> DataFrame:
        return users.stage_users(self["raw_user_subscriptions"])

    @cached_property
    def stg_plans(self) -> DataFrame:
        return users.stage_plans(self["raw_plans"])

    @cached_property
    def stg_models(self) -> DataFrame:
        return models.stage_models(self["raw_models"])

    @cached_property
    def stg_message_reviews(self) -> DataFrame:
        return reviews.stage_message_reviews(self["raw_message_reviews"])

    @cached_property
    def stg_app_reviews(self) -> DataFrame:
        return reviews.stage_app_reviews(self["raw_app_reviews"])

    @cached_property
    def models_snapshot(self) -> DataFrame:
        if self._snapshot is None:
            return build_model_history(self["raw_models"]).drop(*EXTRACT_COLUMNS)
        return self._as_seen(
            extend_snapshot_history(self._snapshot, self["raw_models"])
        )

    @cached_property
    def user_plan_history(self) -> DataFrame:
        return dimensions.build_plan_history(self["raw_user_subscriptions"])

    @cached_property
    def dim_models(self) -> DataFrame:
        return dimensions.build_model_dimension(self.models_snapshot)

    @cached_property
    def price_list(self) -> DataFrame:
        """The model dimension used to price messages, with any price corrections applied."""
        if self._corrections is None or not self._corrections.exists:
            return self.dim_models
        return dimensions.with_corrected_prices(
            self.dim_models, self._corrections.read()
        )

    @cached_property
    def dim_users(self) -> DataFrame:
        return dimensions.build_user_dimension(
            self.stg_users, self.stg_plans, self.stg_app_reviews
        )

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.build_date_dimension(self.spark)

    @cached_property
    def fct_messages(self) -> DataFrame:
        return self.fact_of(self.stg_messages, FACT_COLUMNS)

    @cached_property
    def owners(self) -> DataFrame:
        return get_conversation_owners(self.stg_conversations)

    @cached_property
    def user_tiers(self) -> DataFrame:
        """The ``plan_type`` of every ``user_sk`` in the user dimension, never null."""
        if self.is_stored("dim_users"):
            tiers = self.dim_users.withColumnRenamed("newest_plan_type", "plan_type")
        else:
            plans = dimensions.get_plan_tiers(self.stg_plans)
            tiers = self.stg_users.join(
                plans, F.expr("newest_plan_id = plan_id"), "left"
            )
        return tiers.selectExpr(
            "user_sk", f"coalesce(plan_type, '{UNKNOWN_PLAN_TYPE}') AS plan_type"
        )

    @cached_property
    def hot_conversations(self) -> list[str]:
        """The hot conversation keys to salt, found by scanning one narrow raw column."""
        hot_ids = find_hot_keys(self["raw_messages"], "conversation_id")
        return [UNKNOWN_CONVERSATION_SK, *map(key_of, hot_ids)]

    @cached_property
    def hot_users(self) -> list[str]:
        """The hot user keys to salt, found without building the fact table."""
        if self.is_stored("fct_messages"):
            return find_hot_keys(self.fct_messages, "user_sk")
        hot_owners = self.owners.filter(
            F.col("conversation_sk").isin(self.hot_conversations)
        )
        frequent_user_keys, hot_owner_keys = run_concurrently(
            self.spark,
            lambda: find_hot_keys(self.stg_conversations, "user_sk"),
            lambda: [owner.user_sk for owner in hot_owners.collect()],
        )
        return frequent_user_keys + hot_owner_keys

    @cached_property
    def price_strategy(self) -> JoinStrategy:
        """The strategy for joining messages to the model dimension, based on its measured size.

        A history built only from raw extracts has at most one version per raw row, so measuring
        the extracts first usually avoids computing the history twice.
        """
        has_history = self.is_stored("dim_models") or (
            self._snapshot and self._snapshot.exists
        )
        if (
            not has_history
            and choose_join_strategy(self["raw_models"], "id") is JoinStrategy.BROADCAST
        ):
            return JoinStrategy.BROADCAST
        return choose_join_strategy(self.dim_models, "model_id")

    def fact(self, *columns: str, reread: bool = False) -> DataFrame:
        """Select fact columns. If the fact table is not stored, run only the joins they require.

        Set ``reread`` if the result will be scanned more than once.
        """
        if self.is_stored("fct_messages"):
            return self.fct_messages.selectExpr(*columns)
        fact_df = self.fact_of(self.stg_messages, columns)
        return materialize(fact_df) if reread else fact_df

    def fact_extracted_since(
        self, since: datetime, columns: Sequence[str]
    ) -> DataFrame:
        """Build fact rows for messages with a revision extracted at or after ``since``.

        The latest extracted revision takes precedence, so earlier raw messages need not be read.
        """
        keys = staged_messages = self.staged_since(since)
        if self._staged_messages is None:
            # Read the keys from the raw table, since staging would also scan the message text.
            conversation_sk = surrogate_key(
                "conversation_id", unknown=UNKNOWN_CONVERSATION
            )
            keys = self.raw.read("raw_messages", since).withColumn(
                "conversation_sk", conversation_sk
            )
        return self.fact_of(staged_messages, columns, keys)

    def staged_since(self, since: datetime) -> DataFrame:
        """Return staged messages extracted at or after ``since``, pruning earlier partitions."""
        if self._staged_messages is None:
            return messages.stage_messages(self.raw.read("raw_messages", since=since))
        load_dates = [
            day for day in self._staged_messages.partitions if day >= str(since.date())
        ]
        recent_messages = self._staged_messages.read(load_dates).drop(LOAD_DATE)
        return recent_messages.filter(F.col("extracted_at") >= timestamp_literal(since))

    def fact_of(
        self,
        staged_messages: DataFrame,
        columns: Sequence[str],
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Build the requested fact columns from the given staged messages.

        For small loads, pass ``keys``: a DataFrame with at least the messages' ``id`` and
        ``conversation_sk``. Only reviews and conversations that may match them are then shuffled.
        """

        def build_review_lookup() -> Transform:
            if keys is None:
                return partial(with_reviews, staged_reviews=self.stg_message_reviews)
            latest_reviews = self.reviews_near(keys.selectExpr("id AS message_id"))
            return partial(with_reviews, staged_reviews=latest_reviews)

        def build_owner_lookup() -> Transform:
            if keys is None:
                return partial(
                    with_owners, owners=self.owners, hot=self.hot_conversations
                )
            hot_keys = find_hot_keys(keys, "conversation_sk")
            return partial(with_owners, owners=self.owners_near(keys), hot=hot_keys)

        def build_price_lookup() -> Transform:
            return partial(
                with_prices, dim_models=self.price_list, strategy=self.price_strategy
            )

        builders = {
            REVIEW_COLUMNS: build_review_lookup,
            OWNER_COLUMNS: build_owner_lookup,
            PRICE_COLUMNS: build_price_lookup,
        }
        required = [
            builder
            for outputs, builder in builders.items()
            if set(outputs) & set(columns)
        ]
        fact_df = get_latest_messages(staged_messages)
        for transform in run_concurrently(self.spark, *required):
            fact_df = transform(fact_df)
        return fact_df.selectExpr(*columns)

    def reviews_near(self, keys: DataFrame) -> DataFrame:
        """Return the staged review of each ``message_id`` in ``keys``, plus rare false positives."""
        candidate_reviews = prefilter_by_keys(
            self["raw_message_reviews"], keys, "message_id"
        )
        return reviews.stage_message_reviews(candidate_reviews)

    def owners_near(self, keys: DataFrame) -> DataFrame:
        """Return the owner of each ``conversation_sk`` in ``keys``, plus rare false positives."""
        return get_conversation_owners(
            prefilter_by_keys(self.stg_conversations, keys, "conversation_sk")
        )

    def _as_seen(self, history: DataFrame) -> DataFrame:
        """Return the history as of this run's cutoff, as a stored one may have later extracts."""
        if self.raw.extracted_until:
            history = get_history_as_of(history, self.raw.extracted_until)
        return history.drop(*EXTRACT_COLUMNS)
