"""Jobs that keep running: streaming queries that start together and take in new records until stopped."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

Process = Callable[[DataFrame, int], None]


class RunningJob:
    """The queries of one job. Leaving a ``with`` block stops them; a later start goes on from their checkpoints."""

    def __init__(self, queries: list[StreamingQuery]):
        self.queries = queries

    def catch_up(self) -> None:
        """Return once everything that has arrived by now is processed; raises what made a query fail."""
        for query in self.queries:
            query.processAllAvailable()

    def wait(self) -> None:
        """Keep running until the job is stopped elsewhere or a query fails."""
        for query in self.queries:
            query.awaitTermination()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def __enter__(self) -> RunningJob:
        return self

    def __exit__(self, *_) -> None:
        self.stop()


def start(streams: dict[str, tuple[DataFrame, Process]], workspace: str, interval: str = "10 seconds") -> RunningJob:
    """Start a query for each named stream and what processes its micro-batches, ``interval`` apart."""
    queries = []
    for name, (stream, process) in streams.items():
        writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{workspace}/checkpoints/{name}")
        queries.append(writer.trigger(processingTime=interval).start())
    return RunningJob(queries)
