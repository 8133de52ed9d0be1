"""Helpers for reading shuffle metrics from a query's executed plan."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def _find_exchanges(node) -> Iterator:
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _find_exchanges(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _find_exchanges(node.plan())
    elif node.nodeName() == "Exchange":
        yield node
    for i in range(node.children().size()):
        yield from _find_exchanges(node.children().apply(i))


def count_shuffled_rows(df: DataFrame) -> list[int]:
    """Execute `df` and return the number of rows written by each shuffle. Reused exchanges are listed once."""
    df.collect()
    exchanges = _find_exchanges(df._jdf.queryExecution().executedPlan())
    return [
        exchange.metrics().apply("shuffleRecordsWritten").value()
        for exchange in exchanges
    ]
