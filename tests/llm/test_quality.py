import re
from tests.rows import physical_plan
from tillhouse.llm import queries
from tillhouse.llm.quality import (
    BASE_POLICY,
    compute_rule_ablations,
    apply_policy,
    filter_by_policy,
    with_quality_metrics,
)


def test_filter_computes_metrics_once_without_python_udfs_or_shuffles(
    spark, small_extract
):
    plan = physical_plan(filter_by_policy(queries.read_documents(spark, small_extract)))
    assert (
        plan.count("[#*$%&|<>]") == 1
        and "Python" not in plan
        and "Exchange" not in plan
    )
