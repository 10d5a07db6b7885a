"""Generic DataFrame operators the warehouse is built from."""

from heliograph.operators.constraints import (
    REQUIRED_COLUMNS,
    accepted_rows,
    constraint_violations,
    rejected_batches,
)
from heliograph.operators.dedup import latest_per_key

__all__ = ["REQUIRED_COLUMNS", "accepted_rows", "constraint_violations", "latest_per_key", "rejected_batches"]
