"""Domain-neutral building blocks that take column names as arguments."""

from millrun.operators.typing import typed
from millrun.operators.steps import classify_steps, step_summary
from millrun.operators.running import running_total, stepped_total
from millrun.operators.prefix import prefix_totals
from millrun.operators.dedupe import one_row_per_key

__all__ = [
    "classify_steps",
    "one_row_per_key",
    "prefix_totals",
    "running_total",
    "step_summary",
    "stepped_total",
    "typed",
]
