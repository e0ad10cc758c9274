"""Metrics collected during a write, avoiding a second scan of the output files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation


def _copy_to_cloned_session(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same logical plan and configuration in a cloned session.

    An `Observation` leaves a Spark 4.1 session unable to serialize fitted MLlib models, so it must
    not be registered in the caller's session.
    """
    spark = df.sparkSession
    of_rows = spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows
    return DataFrame(
        of_rows(spark._jsparkSession.cloneSession(), df._jdf.logicalPlan()), spark
    )


class WriteMetrics:
    """Collects named counts and sums over the rows of a single write."""

    def __init__(self, **aggregates: Column) -> None:
        self._aggregates = aggregates
        self._observation: Observation | None = None

    def watch(self, df: DataFrame) -> DataFrame:
        """Return `df` with an observation attached that collects the metrics on write."""
        self._observation = Observation()
        metric_exprs = (
            aggregate.alias(name) for name, aggregate in self._aggregates.items()
        )
        return _copy_to_cloned_session(df).observe(self._observation, *metric_exprs)

    def totals(self) -> dict[str, int]:
        """Return the metrics once the write completes. All values are 0 if no rows were written."""
        metrics = (
            self._observation.get
            if self._observation
            else dict.fromkeys(self._aggregates)
        )
        return {name: metrics[name] or 0 for name in self._aggregates}
