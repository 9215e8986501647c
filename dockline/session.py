"""Session settings sized to the data, for whoever builds the Spark session.

Jobs never change session settings themselves; a deployment applies these
once when it creates the session.  Partitions are sized so that each task
reads and shuffles about ``TARGET_PARTITION_BYTES``, which fits comfortably in
executor memory, and adaptive execution coalesces small shuffle partitions
and splits skewed ones at run time.
"""

from __future__ import annotations

import math

# Bytes each scan split and each shuffle partition should hold.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024

# Upper bound on the initial shuffle partition count: beyond it the map
# output bookkeeping costs more than larger partitions do.
MAX_SHUFFLE_PARTITIONS = 200_000

# State store for the streaming jobs that keep state (deduplication, the
# incremental mart): RocksDB keeps state off the JVM heap and checkpoints it
# incrementally.
STATE_STORE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def settings_for(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Spark SQL settings for jobs that read about ``input_bytes`` on ``total_cores`` cores."""
    by_size = math.ceil(max(input_bytes, 1) / TARGET_PARTITION_BYTES)
    shuffle_partitions = min(MAX_SHUFFLE_PARTITIONS, max(2 * total_cores, by_size))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": STATE_STORE_PROVIDER,
    }
