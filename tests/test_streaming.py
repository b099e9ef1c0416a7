"""The streaming jobs end where the batch jobs end, across restarts."""

import os

from claimlake import runs


def test_streams_equal_batch_results(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    streamed = runs.streaming_claims_to_silver(spark, data)
    batch = runs.bronze_to_silver(spark, data).select(*streamed.columns)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    monthly = runs.streaming_monthly_cost(spark, data)
    expected = runs.cumulative_monthly_cost_utilization(spark, data).select(*monthly.columns)
    assert monthly.exceptAll(expected).count() == 0 and expected.exceptAll(monthly).count() == 0


def test_batches_arrive_together_when_they_are_many():
    few, many = ["b1", "b2", "b3"], [f"b{i:03}" for i in range(100)]
    assert runs._arrivals(few) == [["b1"], ["b2"], ["b3"]] and runs._arrivals([]) == []
    arrivals = runs._arrivals(many)
    assert len(arrivals) == runs.ARRIVALS and sum(arrivals, []) == many
