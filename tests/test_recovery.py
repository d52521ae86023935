"""Check that results are unchanged when executor loss drops shuffle files and cached blocks."""

from __future__ import annotations

import pytest
from tests.compare import assert_matches_sql
from tests.samples import MIXED_EDGES
from trigauge.queries import walks


@pytest.mark.usefixtures("as_if_large", "losing_executors")
def test_iterative_query_on_cached_edges_recovers_from_executor_loss(spark, odd_tables):
    assert_matches_sql(
        walks.walk_survival(spark, odd_tables), odd_tables, walks.WALK_SURVIVAL_SQL
    )
