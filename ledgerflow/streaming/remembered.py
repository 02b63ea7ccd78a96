"""A first-wins load whose cost follows the arriving rows, not the stored table.

The first row of every tx_id ever seen is kept in the state of a streaming aggregate, without expiry.  The ids stored before
the stream began enter it once, as a first drop of their own.  From then on a micro-batch only looks up its own ids; the
stored table isn't read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow import schema as S
from ledgerflow.operators import validation as V
from ledgerflow.streaming.jobs import BatchMarks

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _stored_ids(stored: DataFrame, checkpoint: str) -> DataFrame:
    """The ids of ``stored`` as a stream, saved under ``checkpoint`` at the first start."""
    spark, path = stored.sparkSession, f"{checkpoint}/stored_ids"
    marks = BatchMarks(spark, f"{checkpoint}/marks")
    if "stored_ids" not in marks.done(-1):
        stored.select("tx_id").write.mode("overwrite").parquet(path)
        marks.mark(-1, "stored_ids")
    return spark.readStream.schema("tx_id string").parquet(path)


def remembering_load_stream(
    source: DataFrame, catalog: DataFrame, stored: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Write each new clean transaction of a stream to ``out_path`` once, partitioned by micro-batch and tx_date.

    Of the rows of one tx_id the micro-batch that comes first wins, and in it the smallest ingest_seq.  Rows without a user
    or a date, and ids of ``stored``, are left out.  A micro-batch that runs again starts from the same state and replaces
    its own folder, so stops and restarts neither lose nor repeat a row.  ``stored`` is read at the first start only.

    The state is kept in RocksDB on the executors' disks, with its changes saved under ``checkpoint``.
    """
    spark = source.sparkSession
    clean = V.clean_columns(V.with_issues(source, catalog).where(V.is_clean()))
    clean = clean.where(F.col("user_id").isNotNull() & F.col("tx_date").isNotNull())
    now = F.current_timestamp()  # one time for a whole micro-batch, and the same when it runs again
    rest = [c for c in S.CLEAN.fieldNames() if c not in ("tx_id", "ingest_seq")]
    arriving = clean.select("tx_id", now.alias("arrived"), "ingest_seq", *rest)
    known = _stored_ids(stored, checkpoint).withColumn("arrived", F.timestamp_seconds(F.lit(0)))
    rows = arriving.unionByName(known, allowMissingColumns=True)
    seen = rows.groupBy("tx_id").agg(
        F.min(F.struct("arrived", "ingest_seq", *rest)).alias("first"), F.max("arrived").alias("last_arrived")
    )
    # Both times are compared, so an id also stays out if the clock was set back.
    new = seen.where((F.col("first.arrived") == now) & (F.col("last_arrived") == now))

    def write(batch: DataFrame, batch_id: int) -> None:
        found = batch.select("tx_id", "first.*").select(*S.CLEAN.fieldNames()).hint("rebalance", "tx_date")
        found.write.mode("overwrite").partitionBy("tx_date").parquet(f"{out_path}/batch_id={batch_id}")

    writer = new.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)  # a query keeps the settings that it starts with
    try:
        return writer.start()
    finally:
        spark.conf.set(_PROVIDER, before)
