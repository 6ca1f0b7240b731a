"""Continuous enrichment of lookup messages against a refreshed snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.plans.enrich import enrich_messages
from clickweave.sources.jdbc import Snapshot
from clickweave.sources.schemas import schema_of
from clickweave.streaming.ingest import TableSink, run_once


def run_enrich(spark: SparkSession, messages: DataFrame, snapshot: Snapshot, workspace: str) -> DataFrame:
    """Enrich the messages available now, each once, against the current snapshot; returns all of them so far.

    A batch that is run again after a stop replaces its rows, whatever was reloaded in between.
    """

    def enriched(new: DataFrame) -> dict[str, DataFrame]:
        return {"enriched": enrich_messages(new.select("log_offset", "value"), snapshot.get())}

    sink = TableSink(spark, f"{workspace}/tables", spark.createDataFrame([], schema_of("key_messages")), enriched)
    return run_once(messages, sink, f"{workspace}/checkpoint").read("enriched")
