"""Writing several independent tables at once.

Each table is its own Spark job; jobs submitted from separate threads run side by
side, so small tables do not wait for one another and the cluster stays busy
between the stages of a large one. A failure in any write is raised after the
others have finished.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame


def write_parquet_tables(tables: dict[str, DataFrame], paths: dict[str, str], mode: str = "overwrite",
                         max_parallel: int = 4) -> None:
    """Writes ``tables[name]`` to ``paths[name]`` as Parquet, up to ``max_parallel`` at once."""
    if not tables:
        return

    def write(name: str) -> None:
        tables[name].write.mode(mode).parquet(paths[name])

    with ThreadPoolExecutor(max_workers=min(max_parallel, len(tables))) as pool:
        futures = [pool.submit(write, name) for name in tables]
    for future in futures:
        future.result()
