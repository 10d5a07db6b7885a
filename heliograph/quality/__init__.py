"""Declared data-quality checks of the warehouse models."""

from heliograph.quality.checks import (
    Models,
    QualityCheckFailed,
    dq_accepted_values,
    dq_between,
    dq_not_null,
    dq_relationships,
    dq_suite,
    dq_unique,
)

__all__ = [
    "Models",
    "QualityCheckFailed",
    "dq_accepted_values",
    "dq_between",
    "dq_not_null",
    "dq_relationships",
    "dq_suite",
    "dq_unique",
]
