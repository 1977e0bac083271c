"""What a lost executor takes with it, brought about in a local session."""

from pyspark.sql import DataFrame


def collect_before_and_after_executor_loss(
    result: DataFrame,
) -> tuple[list[str], list[str]]:
    """A result's rows, and its rows again once all shuffle files and cached blocks are gone and must be rebuilt."""
    before = sorted(map(repr, result.collect()))
    context = result.sparkSession.sparkContext._jsc
    environment = context.sc().env()
    environment.mapOutputTracker().removeOutputsOnExecutor(environment.executorId())
    for cached in context.getPersistentRDDs().values():
        cached.unpersist(True)
    return before, sorted(map(repr, result.collect()))
