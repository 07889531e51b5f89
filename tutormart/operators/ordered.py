"""Skew-resistant window functions that avoid sorting all rows of a key in one task.

A plain window sends all rows of a key to one task. Here each key's timeline is split into slices
that are sorted independently, and only one or two rows per slice are combined to propagate values
across slice boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tutormart.functions.times import time_bucket
from tutormart.operators.lookup import find_hot_keys
from tutormart.session import get_shuffle_partitions
from tutormart.storage.scratch import materialize

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

# Long time buckets keep the number of per-slice aggregates small.
_SUMMARY_BUCKET_DURATION = timedelta(hours=1)

# With at most one row per microsecond, this limits a slice to ten million rows, and a key's
# boundary rows (the first and last of each slice) to about six million per year.
_NEIGHBOUR_BUCKET_DURATION = timedelta(seconds=10)


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by ``keys`` and ordered by ``time``, then ``tie_break``.

    Keys and timestamps must not be null. The ``with_`` methods take a SQL expression ``expr`` and
    add the result as ``output_col``. Those that aggregate over all preceding rows read ``df``
    several times, as does ``sliced``, so it should be stored or materialized.
    """

    keys: Sequence[str]
    time: str
    tie_break: Sequence[str] = ()

    def with_previous(self, df: DataFrame, output_col: str, expr: str) -> DataFrame:
        """Add the previous row's value, like ``lag``. Timestamps must be unique per key."""
        return self._with_neighbour(df, output_col, expr, "lag")

    def with_next(self, df: DataFrame, output_col: str, expr: str) -> DataFrame:
        """Add the next row's value, like ``lead``. Timestamps must be unique per key."""
        return self._with_neighbour(df, output_col, expr, "lead")

    def with_sum_before(self, df: DataFrame, output_col: str, expr: str) -> DataFrame:
        """Add the running sum over all preceding rows, or 0 if there are none."""
        return self._with_running(
            df,
            output_col,
            expr,
            "sum({})",
            f"sum({expr})",
            "coalesce({}, 0) + coalesce({}, 0)",
        )

    def with_max_before(self, df: DataFrame, output_col: str, expr: str) -> DataFrame:
        """Add the running maximum over all preceding rows, or null if there are none."""
        return self._with_running(
            df, output_col, expr, "max({})", f"max({expr})", "greatest({}, {})"
        )

    def with_last_before(self, df: DataFrame, output_col: str, expr: str) -> DataFrame:
        """Add the last non-null value among all preceding rows."""
        last_value = (
            f"max_by({expr}, struct({self._order})) FILTER (WHERE {expr} IS NOT NULL)"
        )
        return self._with_running(
            df, output_col, expr, "last({}, true)", last_value, "coalesce({}, {})"
        )

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, a non-decreasing number that splits each timeline into small slices.

        Time buckets are the default because they need no shuffle. If a burst makes any bucket hot,
        the rows are range partitioned evenly instead, which can split even rows with the same
        timestamp.
        """
        bucketed_df = df.withColumn(
            "_slice", time_bucket(self.time, _SUMMARY_BUCKET_DURATION)
        )
        slice_hashes = bucketed_df.selectExpr(
            f"xxhash64({', '.join(self.keys)}, _slice) AS piece"
        )
        if not find_hot_keys(slice_hashes, "piece"):
            return bucketed_df
        sort_columns = [*self.keys, self.time, *self.tie_break]
        partitioned_df = df.repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *sort_columns
        )
        return materialize(partitioned_df.withColumn("_slice", F.spark_partition_id()))

    @property
    def _order(self) -> str:
        return ", ".join([self.time, *self.tie_break])

    def _window(self, slice_col: str) -> str:
        return (
            f"PARTITION BY {', '.join(self.keys)}, {slice_col} ORDER BY {self._order}"
        )

    def _with_neighbour(
        self, df: DataFrame, output_col: str, expr: str, offset_func: str
    ) -> DataFrame:
        """Apply ``lag`` or ``lead`` within each slice, then across the slices' boundary rows."""
        slice_window = f"OVER ({self._window('_slice')})"
        boundary_window = f"OVER ({self._window('_inner_slice')})"
        return (
            df.withColumn("_slice", time_bucket(self.time, _NEIGHBOUR_BUCKET_DURATION))
            .selectExpr(
                "*",
                f"{offset_func}(struct({expr} AS value)) {slice_window} AS _neighbour",
                f"if(lag(true) {slice_window} AND lead(true) {slice_window}, _slice, NULL) AS _inner_slice",
            )
            .selectExpr(
                *df.columns,
                f"if(_neighbour IS NULL, {offset_func}({expr}) {boundary_window}, _neighbour.value) AS {output_col}",
            )
        )

    def _with_running(
        self,
        df: DataFrame,
        output_col: str,
        expr: str,
        agg_template: str,
        slice_agg: str,
        combine_template: str,
    ) -> DataFrame:
        """Combine the running aggregate within a row's slice with that of all preceding slices."""
        sliced_df = self.sliced(df)
        preceding_slices = f"PARTITION BY {', '.join(self.keys)} ORDER BY _slice {_PRECEDING_ROWS_FRAME}"
        prefix_aggs = (
            sliced_df.groupBy(*self.keys, "_slice")
            .agg(F.expr(f"{slice_agg} AS _summary"))
            .selectExpr(
                *self.keys,
                "_slice",
                f"{agg_template.format('_summary')} OVER ({preceding_slices}) AS _carried",
            )
        )
        local_agg = f"{agg_template.format(expr)} OVER ({self._window('_slice')} {_PRECEDING_ROWS_FRAME})"
        # The window needs this shuffle and sort anyway, so a broadcast join would save nothing.
        return sliced_df.join(
            prefix_aggs.hint("merge"), [*self.keys, "_slice"], "left"
        ).selectExpr(
            *df.columns,
            f"{combine_template.format(local_agg, '_carried')} AS {output_col}",
        )
