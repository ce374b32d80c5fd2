"""Physical-plan properties: pruning, pushdown, no all-pairs joins."""

from __future__ import annotations

import pytest

from cograph.operators import graph as G
from cograph.operators import quality as Q
from cograph.operators import ratings as R
from cograph.operators.paths import least_weight_edges
from cograph.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pairing_reads_three_columns_with_pushed_filters(spark, small):
    plan = _plan(R.item_pairs(read_table(spark, small, "ratings")))
    assert "ReadSchema: struct<user_id:string,movie_id:string,rating:int>" in plan
    assert "PushedFilters: [IsNotNull(movie_id), IsNotNull(rating)" in plan
    assert "hashpartitioning(user_id" in plan and "_slot" in plan


def test_edge_folding_reads_edge_columns_only(spark, small):
    plan = _plan(least_weight_edges(read_table(spark, small, "edges")))
    assert "ReadSchema: struct<src:string,dst:string,weight:int>" in plan
    assert "partial_min" in plan


@pytest.mark.parametrize("build", [
    lambda r, e, m: R.corating_lists(r),
    lambda r, e, m: R.corating_support(r),
    lambda r, e, m: Q.ratings_validate(r, m),
    lambda r, e, m: G.vertex_degrees(e),
    lambda r, e, m: G.graph_state(e),
])
def test_no_all_pairs_joins(spark, small, build):
    df = build(read_table(spark, small, "ratings"), read_table(spark, small, "edges"), read_table(spark, small, "movies"))
    plan = _plan(df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_degrees_count_each_pair_of_ends_once(spark, small):
    plan = _plan(G.vertex_degrees(read_table(spark, small, "edges")))
    assert plan.index("Generate") < plan.rindex("hashpartitioning")  # rows are doubled only after the first shuffle
