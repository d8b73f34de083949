"""Intermediate tables of this package, written to the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..workspace import run_dir


def stored(df: DataFrame, job: str, codec: str = "zstd") -> DataFrame:
    """Write `df` once below the shared checkpoint folder and return it as read from there.

    This cuts the lineage: later steps reread the files, also after executors are lost.
    """
    path = run_dir(df.sparkSession, f"llm-{job}")
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
