"""Array sums do not depend on the number of shuffle partitions."""

from __future__ import annotations

import numpy as np
import pytest

from trigauge.llm.tasks import sum_over_partitions
from trigauge.session import session_settings


@pytest.mark.parametrize("partitions", [8, 200])
def test_sums_each_partition_exactly_once(spark, partitions):
    def compute_partial_sum(batches):
        return np.arange(5000) * sum(len(batch) for batch in batches)

    with session_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        total = sum_over_partitions(
            spark.range(100, numPartitions=12), compute_partial_sum, (2, 2500)
        )
    assert total.ravel().tolist() == list(range(0, 500_000, 100))
