"""Intermediate tables on the shared folder, so that a lost executor costs one task and not the lineage."""

from pyspark.sql import DataFrame

from workforce.workspace import new_work_dir

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, purpose: str, compression: str | None = None) -> DataFrame:
    """Write a table under the folder of ``spark.checkpoint.dir`` and return it as read back."""
    spark = df.sparkSession
    path = new_work_dir(spark, f"llm-{purpose}")
    # Once the table is written, nothing reads what was shuffled for it.
    previous = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path, compression=compression)
    finally:
        spark.conf.set(_FREE_SHUFFLES, previous)
    return spark.read.schema(df.schema).parquet(path)
