"""Spark session configuration for tests."""

from contextlib import contextmanager

from beatbook.operators.skew import BROADCAST_BYTES, SAMPLE_FRACTION, TASK_ROWS

# Exercise the large-data code paths on small inputs: disable broadcasts and split every hot key.
STRESS_CONF = {
    BROADCAST_BYTES: "0",
    SAMPLE_FRACTION: "1",
    TASK_ROWS: "50",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
}


@contextmanager
def overridden(spark, settings):
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
