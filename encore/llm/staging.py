"""What every operator needs from the session: workers that know this package, and a shared folder for tables in between."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.session import scratch_path, ship_package

BATCH_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Whole texts and vectors are wide rows: Spark's own 10,000 of them take tens of MB, several times over in each task.
BATCH_ROWS = 1000


def prepare_workers(spark: SparkSession) -> None:
    """Make this package known to Python workers, and hand them rows in small batches unless the session sets a size."""
    ship_package(spark)
    if spark.conf.get(BATCH_ROWS_CONF, None) is None:
        spark.conf.set(BATCH_ROWS_CONF, str(BATCH_ROWS))


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores added until no column of `df` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as Parquet below the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs only its running tasks, and a step
    that is used twice is computed once.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
