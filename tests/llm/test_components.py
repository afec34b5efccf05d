"""Connected components of links that form one long chain."""

from kith.llm.components import components


def test_long_chain_keeps_plans_small(spark):
    found = components(spark.range(200).selectExpr("id AS a", "id + 1 AS b"))
    assert {(r.node, r.component) for r in found.collect()} == {(k, 0) for k in range(201)}
    # The planner's estimate of the size, which joins multiply, must not grow with the number of steps.
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 40
