"""Exactly-once micro-batch writes to a warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardclock.session import default_settings, target_parallelism
from wardclock.sources.warehouse import Update, Warehouse

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_STORE_CONF = {
    f"{_STATE_STORE_CONF_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchHandler = Callable[[Update, DataFrame], None]


def start_streaming_query(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    batch_handler: BatchHandler,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `batch_handler(update, batch_df)` per micro-batch, resuming from checkpoint `name`.

    For a streaming aggregation, each batch contains the updated groups. With a `trigger_interval`, such as
    '5 minutes', the query keeps running; otherwise it stops after processing the available data. The batch id is
    committed together with the tables, so a batch that Spark replays after a crash is not applied twice.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.current().batches.get(name, -1):
            # A replayed batch must still be fully consumed, or stateful operators would not commit their state.
            batch_df.write.format("noop").mode("append").save()
            return
        with warehouse.update() as update:
            batch_handler(update, batch_df)
            update.batches[name] = batch_id

    spark = stream_df.sparkSession
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch_once)
    writer = writer.option("checkpointLocation", warehouse.path(f"_checkpoints/{name}"))
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    # The state partition count is fixed on first run, and the default 200 suits neither a laptop nor a large cluster.
    with default_settings(
        spark,
        _ROCKSDB_STATE_STORE_CONF
        | {"spark.sql.shuffle.partitions": str(target_parallelism(spark))},
    ):
        return writer.start()
