"""Writing cleaned tables and their reports, and reading them back."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the table read back.

    Reading back cuts the lineage: whatever uses the result starts from the
    written files, which a lost executor cannot take away.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_tables(tables: dict[str, DataFrame], paths: dict[str, str]) -> dict[str, DataFrame]:
    """Write independent tables as concurrent Spark jobs; return them read back.

    Spark's scheduler runs the jobs side by side, so a small report does not
    wait for a large table to finish writing. Each task is wrapped so its JVM
    thread ends with the Python thread.
    """
    if not tables:
        return {}
    session = next(iter(tables.values())).sparkSession
    task = inheritable_thread_target(session)(write_table)
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        futures = {n: pool.submit(task, df, paths[n]) for n, df in tables.items()}
        return {n: f.result() for n, f in futures.items()}
