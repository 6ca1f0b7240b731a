"""Database lookups and upserts over JDBC.

Connection settings and credentials always come from the caller.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickweave.session import shared_dir

log = logging.getLogger(__name__)


def read_table_jdbc(
    spark: SparkSession, url: str, table: str, properties: dict[str, str], where: str | None = None
) -> DataFrame:
    """Read ``table`` (optionally only rows matching ``where``, evaluated in the database)."""
    source = table if where is None else f"(SELECT * FROM {table} WHERE {where}) src"
    return spark.read.jdbc(url, source, properties=properties)


class Snapshot:
    """A lookup table reloaded whole at a fixed interval.

    ``load()`` returns a DataFrame; it is checkpointed so the snapshot is a
    fixed copy in the shared folder, not a query re-run against the
    database by every task. A failed reload keeps the previous snapshot.
    """

    def __init__(self, load: Callable[[], DataFrame], interval_seconds: float, clock: Callable[[], float] = time.time):
        self._load = load
        self.interval = interval_seconds
        self._clock = clock
        self._df: DataFrame | None = None
        self._loaded_at: float | None = None

    @property
    def current(self) -> DataFrame | None:
        """The copy that serves now, without a reload."""
        return self._df

    def get(self) -> DataFrame:
        now = self._clock()
        if self._df is None or now - (self._loaded_at or 0) >= self.interval:
            try:
                fresh = self._load()
                shared_dir(fresh.sparkSession)
                self._df = fresh.checkpoint(eager=True)
                self._loaded_at = now
            except Exception:
                if self._df is None:
                    raise
                log.warning("snapshot reload failed; keeping the previous snapshot", exc_info=True)
                self._loaded_at = now
        return self._df


def upsert_jdbc(
    spark: SparkSession,
    rows: DataFrame,
    url: str,
    table: str,
    key: str,
    properties: dict[str, str],
    batch_size: int = 50,
    staging: str | None = None,
) -> None:
    """Upsert ``rows`` into ``table`` by ``key``: rows are written to a staging
    table in batches from the tasks, then one ``MERGE`` statement applies them.

    Rows of other keys are untouched; repeating the same rows changes nothing.
    """
    staging = staging or f"{table}_staging"
    rows.write.mode("overwrite").option("batchsize", str(batch_size)).jdbc(url, staging, properties=properties)
    cols = [c for c in rows.columns if c != key]
    sets = ", ".join(f"{c} = s.{c}" for c in cols)
    names = ", ".join([key, *cols])
    values = ", ".join(f"s.{c}" for c in [key, *cols])
    merge = (
        f"MERGE INTO {table} t USING {staging} s ON t.{key} = s.{key} "
        f"WHEN MATCHED THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED THEN INSERT ({names}) VALUES ({values})"
    )
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(merge)
        stmt.close()
    finally:
        conn.close()
