"""Kafka source and sink for the two topics. Requires Spark's ``spark-sql-kafka-0-10`` package.

Jobs accept a location of the form ``kafka://host:port,host:port`` in place of a directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.session import set_utc_timezone

_SCHEME = "kafka://"
_MAX_PARTITIONS = 4096
_TYPICAL_MESSAGE_BYTES = 128


def is_kafka(location: str) -> bool:
    """Return whether ``location`` refers to Kafka brokers rather than a directory."""
    return str(location).startswith(_SCHEME)


def read_topic_stream(
    spark: SparkSession, location: str, topic: str, trigger_bytes: int
) -> DataFrame:
    """Stream a topic from its earliest offsets in the stored-topic schema, about ``trigger_bytes`` per trigger."""
    set_utc_timezone(spark)
    reader = spark.readStream.format("kafka").options(
        **_broker_options(location), subscribe=topic, startingOffsets="earliest"
    )
    return from_kafka_records(
        reader.load(
            maxOffsetsPerTrigger=max(trigger_bytes // _TYPICAL_MESSAGE_BYTES, 1)
        )
    )


def send_messages(messages_df: DataFrame, location: str, topic: str) -> None:
    """Publish encoded messages to a topic with at-least-once delivery."""
    to_kafka_records(messages_df, topic).write.format("kafka").options(
        **_broker_options(location)
    ).save()


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. The topic must use broker arrival timestamps (``LogAppendTime``).

    Offsets are unique only within a partition, so ``seq`` encodes both offset and partition. The encoding supports
    up to ``_MAX_PARTITIONS`` partitions; records from any higher partition raise an error.
    """
    partition_limit_error = (
        f"raise_error('A topic can have at most {_MAX_PARTITIONS} partitions.')"
    )
    return records_df.selectExpr(
        f"IF(partition < {_MAX_PARTITIONS}, offset * {_MAX_PARTITIONS} + partition, {partition_limit_error}) AS seq",
        "partition AS partition_num",
        "timestamp AS arrived_at",
        "string(value) AS payload",
    )


def to_kafka_records(messages_df: DataFrame, topic: str) -> DataFrame:
    """Convert messages to Kafka records with explicit partitions, since key hashing would leave some empty."""
    records_df = messages_df.selectExpr(
        "string(partition_num) AS key", "payload AS value", "partition_num AS partition"
    )
    return records_df.withColumn("topic", F.lit(topic))


def _broker_options(location: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": location.removeprefix(_SCHEME)}
