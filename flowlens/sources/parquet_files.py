"""Write result tables as Parquet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flowlens.sources.filesystem import reserve_output_path


def parquet_sink(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to ``path``, overwriting previous output, and return a DataFrame that reads it back."""
    reserve_output_path(df.sparkSession, path, partition_by)
    df.write.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
