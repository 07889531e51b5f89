"""Map failure counts to data quality statuses."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASS = "pass"
WARN = "warn"
ERROR = "error"
SKIPPED = "skipped"


class QualityError(RuntimeError):
    """Raised when a data quality report contains an ``error`` status."""


class FailureThresholds(NamedTuple):
    """Minimum failure counts at which a check reports a warning or an error."""

    warn: int
    error: int


NO_TOLERANCE = FailureThresholds(warn=1, error=1)


def status_from_conditions(error_condition: str, warn_condition: str) -> Column:
    """Build a status column from two SQL conditions; errors take precedence over warnings."""
    return F.expr(
        f"CASE WHEN {error_condition} THEN '{ERROR}' WHEN {warn_condition} THEN '{WARN}' ELSE '{PASS}' END"
    )


def status_from_thresholds(thresholds: Mapping[str, FailureThresholds]) -> Column:
    """Compare each named column with its thresholds and return the most severe status."""
    return status_from_conditions(
        " OR ".join(
            f"{column} >= {threshold.error}" for column, threshold in thresholds.items()
        ),
        " OR ".join(
            f"{column} >= {threshold.warn}" for column, threshold in thresholds.items()
        ),
    )


def get_worst_status(*statuses: str) -> str:
    """Return the most severe of the given statuses."""
    return max(statuses, key=(PASS, WARN, ERROR).index)


def raise_on_errors(report: DataFrame) -> DataFrame:
    """Raise ``QualityError`` if any row's ``status`` is an error; warnings do not raise."""
    error_count = report.filter(F.col("status") == ERROR).count()
    if error_count:
        raise QualityError(f"errors in the report: {error_count}")
    return report
