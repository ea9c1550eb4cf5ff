"""Tests for choosing the number of model-fitting tasks from the row count."""

import pytest

from matchform.models.outcome import get_num_fit_tasks


@pytest.mark.parametrize(
    ("rows", "tasks"),
    [
        (1, 1),
        (100_000, 5),
        (1_000_000, 12),
        (6_000_000, 12),
        (6_000_001, 24),
        (60_000_000, 120),
    ],
)
def test_exceeds_preferred_task_count_only_above_per_task_row_limit(rows, tasks):
    assert get_num_fit_tasks(rows) == tasks
