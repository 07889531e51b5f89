"""Declarative check types, evaluated together by ``tutormart.quality.evaluation``."""

from collections.abc import Callable, Sequence
from dataclasses import KW_ONLY, dataclass, field

from pyspark.sql import Column, DataFrame

from tutormart.quality.status import NO_TOLERANCE, FailureThresholds

WHOLE_ROW = "*"


@dataclass(frozen=True, eq=False)
class Check:
    """Base class for data quality checks, defining the target and the failure thresholds.

    ``shown`` lists the SQL expressions stored for a failing row; the default is the row's columns.
    """

    relation: str
    column: str
    _: KW_ONLY
    name: str
    limits: FailureThresholds = NO_TOLERANCE
    suite: str = "custom"
    shown: Sequence[str] = ()

    @property
    def reads(self) -> tuple[str, ...]:
        """Names of the relations that this check reads."""
        return (self.relation,)


@dataclass(frozen=True, eq=False)
class RowCheck(Check):
    """Count one failure per row where ``fails`` is true; a null result passes."""

    fails: str | Column


@dataclass(frozen=True, eq=False)
class Unique(Check):
    """Count one failure per distinct non-null value that has duplicates."""

    name: str = field(default="unique", kw_only=True)


@dataclass(frozen=True, eq=False)
class AcceptedValues(Check):
    """Count one failure per distinct non-null value that is not in ``values``."""

    values: Sequence[str | int]
    name: str = field(default="accepted_values", kw_only=True)


@dataclass(frozen=True, eq=False)
class Relationship(Check):
    """Count one failure per row whose non-null foreign key is missing from the parent column."""

    parent: str
    parent_column: str
    name: str = field(default="relationships", kw_only=True)

    @property
    def reads(self) -> tuple[str, ...]:
        return (self.relation, self.parent)


@dataclass(frozen=True, eq=False)
class EqualRowCount(Check):
    """Compare the row counts of two relations; the absolute difference is the failure count."""

    other: str
    name: str = field(default="equal_rowcount", kw_only=True)

    @property
    def reads(self) -> tuple[str, ...]:
        return (self.relation, self.other)


@dataclass(frozen=True, eq=False)
class QueryCheck(Check):
    """Count one failure per row returned by ``query``.

    ``query`` receives the DataFrame for ``relation``, followed by those for ``others``.
    """

    query: Callable[..., DataFrame]
    others: Sequence[str] = ()

    @property
    def reads(self) -> tuple[str, ...]:
        return (self.relation, *self.others)


def not_null(
    relation: str, *columns: str, limits: FailureThresholds = NO_TOLERANCE
) -> list[Check]:
    """Build a not-null check for each column."""
    return [
        RowCheck(relation, c, f"{c} IS NULL", name="not_null", limits=limits)
        for c in columns
    ]


def keys(
    relation: str, *columns: str, limits: FailureThresholds = NO_TOLERANCE
) -> list[Check]:
    """Build not-null and uniqueness checks, treating each column as a separate key."""
    unique_checks = [Unique(relation, column, limits=limits) for column in columns]
    return [*not_null(relation, *columns, limits=limits), *unique_checks]


def non_negative(relation: str, *columns: str) -> list[Check]:
    """Build a non-negative check for each column."""
    return [RowCheck(relation, c, f"{c} < 0", name="non_negative") for c in columns]


def rule(
    relation: str,
    name: str,
    failure_condition: str | Column,
    limits: FailureThresholds = NO_TOLERANCE,
    shown: Sequence[str] = (),
) -> Check:
    """Build a row-level check that is not tied to a single column."""
    return RowCheck(
        relation, WHOLE_ROW, failure_condition, name=name, limits=limits, shown=shown
    )
