from tests.rows import collect_multiset
from tillhouse.operators.placement import build_colocation_predicate


def test_colocation_predicate_excludes_small_and_scattered_groups(spark):
    name_expr = "CASE WHEN id % 2 = 0 THEN 'scattered' WHEN id < 20 THEN 'small' WHEN id < 6000 THEN 'large' END AS name"
    df = spark.range(0, 12_000, 1, 4).selectExpr(name_expr)
    is_colocated = build_colocation_predicate(df, ["name"])
    assert collect_multiset(df.filter(is_colocated)) == {
        ("large",): 2990,
        (None,): 3000,
    }
    assert collect_multiset(df.filter(~is_colocated)) == {
        ("scattered",): 6000,
        ("small",): 10,
    }


def test_colocation_predicate_is_none_when_partition_is_too_large_to_sort(
    spark, monkeypatch
):
    monkeypatch.setattr("tillhouse.operators.placement.ROWS_PER_TASK", 1999)
    assert (
        build_colocation_predicate(
            spark.range(0, 2000, 1, 1).selectExpr("id % 2 AS name"), ["name"]
        )
        is None
    )
