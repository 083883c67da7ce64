"""Test helper for reading a query's shuffle metrics."""

from pyspark.sql import DataFrame


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute the query and count the records written by shuffles whose schema includes the column."""

    def count_in_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        shuffles_column = node.nodeName() == "Exchange" and column in list(
            node.schema().fieldNames()
        )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return records_written + sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())
