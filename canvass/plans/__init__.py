"""Query patterns that stay parallel under heavy key skew.

This package contains no election-specific logic.
"""

# Maximum number of rows from one group per task. Larger groups are split.
TASK_ROWS = 200_000
