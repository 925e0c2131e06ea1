"""Tables written between steps: a lineage cut that any executor can read again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventide.session import state_path


def unused(df: DataFrame, name: str) -> str:
    """A column name that the table does not use yet, whatever the case of its letters."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the shared checkpoint folder once and read it back."""
    spark = df.sparkSession
    path = state_path(spark, "llm", name, fresh=True)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
