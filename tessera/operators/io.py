"""Writing one computed DataFrame to several tables in a single pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_partitioned(df: DataFrame, path: str, column: str, cases: dict[str, str], default: str) -> dict[str, DataFrame]:
    """Write ``df`` once to a new ``path``, partitioned by an outcome column, and read each part back.

    ``cases`` maps an outcome name to a SQL condition tried in order; rows
    matching none get ``default``.  The expensive upstream work (decoding,
    parsing) therefore runs once even though it feeds several tables, and
    the returned DataFrames start from the written files, which cuts
    lineage.  Every outcome is returned, empty when no row had it.
    """
    outcome = F.lit(default)
    for name, cond in reversed(list(cases.items())):
        outcome = F.when(F.expr(cond), F.lit(name)).otherwise(outcome)
    tagged = df.withColumn(column, outcome)
    tagged.write.mode("errorifexists").partitionBy(column).parquet(path)
    spark = df.sparkSession
    written = spark.read.schema(tagged.schema).parquet(path)
    return {name: written.where(F.col(column) == name).drop(column) for name in [*cases, default]}
