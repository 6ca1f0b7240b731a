"""Lookup snapshots and message enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.operators.lookups import latest_per_key
from clickweave.sources.tables import once_per_offset, read_table


def profile_snapshot(profiles: DataFrame) -> DataFrame:
    """Each user_key's row with the largest row_id: user_key, name, age, row_id."""
    return latest_per_key(profiles, "user_key", ["row_id"], ["name", "age", "row_id"])


def score_snapshot(rules: DataFrame) -> DataFrame:
    """Live rules (is_delete = 0, name not NULL), the largest id per name."""
    live = rules.where((F.col("is_delete") == 0) & F.col("name").isNotNull())
    return latest_per_key(live, "name", ["id"], ["score", "id"])


def enrich_messages(messages: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Left-join messages to the snapshot on exact ``value == user_key``; add a JSON payload.

    The payload has exactly the fields name and age (JSON null where stored
    NULL), or is NULL when no profile matches. Spark broadcasts the snapshot if
    its size in bytes allows it.
    """
    dim = snapshot.select(F.col("user_key").alias("value"), "name", "age", F.lit(True).alias("_hit"))
    payload = F.when(F.col("_hit"), F.to_json(F.struct("name", "age"), {"ignoreNullFields": "false"}))
    return messages.join(dim, "value", "left").select(
        "log_offset", "value", "name", "age", payload.alias("payload")
    )


def broadcast_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Each lookup message with the matching profile from the latest snapshot."""
    messages = once_per_offset(read_table(spark, root, "key_messages", ["log_offset", "value"]))
    snapshot = profile_snapshot(read_table(spark, root, "user_profiles", ["user_key", "name", "age", "row_id"]))
    return enrich_messages(messages, snapshot)


def jdbc_user_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The user-profile table as a keyed snapshot: the last duplicate of a key wins."""
    return profile_snapshot(read_table(spark, root, "user_profiles", ["user_key", "name", "age", "row_id"]))


def jdbc_score_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Live scoring rules as a name-to-score lookup."""
    return score_snapshot(read_table(spark, root, "score_rules", ["id", "name", "score", "is_delete"]))


# Reference SQL (DuckDB dialect).

_SNAPSHOT = """
SELECT user_key, name, age, row_id FROM user_profiles
QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY row_id DESC) = 1
"""

JDBC_USER_SNAPSHOT_SQL = _SNAPSHOT

JDBC_SCORE_SNAPSHOT_SQL = """
SELECT name, score, id FROM score_rules WHERE is_delete = 0 AND name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name ORDER BY id DESC) = 1
"""

BROADCAST_ENRICH_SQL = f"""
SELECT m.log_offset, m.value, s.name, s.age,
       CASE WHEN s.user_key IS NOT NULL THEN CAST(json_object('name', s.name, 'age', s.age) AS VARCHAR) END AS payload
FROM (SELECT DISTINCT log_offset, value FROM key_messages) m
LEFT JOIN ({_SNAPSHOT}) s ON s.user_key = m.value
"""

USER_ENRICH_SQL = f"""
SELECT log_offset, value, payload FROM ({BROADCAST_ENRICH_SQL})
"""

KAFKA_MESSAGES_READ_SQL = """
SELECT DISTINCT log_offset, make_timestamp(epoch_us(ingest_ts)) AS ingest_ts, value FROM key_messages
"""


def jdbc_profile_snapshot(spark, url: str, properties: dict[str, str], table: str = "user_profiles") -> DataFrame:
    """Profile snapshot read from the operational database with caller-supplied settings."""
    from clickweave.sources.jdbc import read_table_jdbc

    return profile_snapshot(read_table_jdbc(spark, url, table, properties))


def jdbc_live_scores(spark, url: str, properties: dict[str, str], table: str = "score_rules") -> DataFrame:
    """Live score lookup; deleted rows are filtered inside the database read."""
    from clickweave.sources.jdbc import read_table_jdbc

    return score_snapshot(read_table_jdbc(spark, url, table, properties, where="is_delete = 0"))
