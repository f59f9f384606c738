"""Streaming quarantine: route every delivered record that fails typing to a rejects table.

``feed_records`` and ``feed_pages`` are read as one stream, so a page row that lands after
its records starts a micro-batch of its own. Each micro-batch is typed with the strict
rules and matched to the page rows landed so far (``feed_pages``, read fresh for
every micro-batch, since it is small next to the records):

* records of successful fetches with an invalid field are appended to
  ``quarantine`` (one row per fetch and position: copies landed twice, in one
  micro-batch or in two, are reported once);
* records whose fetch row has not landed yet wait in ``pending_records`` and are
  retried with the next micro-batch; records of failed fetches are dropped;
* the micro-batch's epoch is published with its rows, and an epoch already
  published is skipped, so a restart from the checkpoint reports nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from price_warehouse import schemas as S
from price_warehouse.operators.records import parse_landed
from price_warehouse.plans.tables import TableStore, rows_frame
from price_warehouse.sources.landed import is_successful, records_of
from price_warehouse.streaming.ingest_stream import FILES_PER_TRIGGER, landed_stream

EPOCHS = T.StructType([T.StructField("epoch", T.LongType())])


def quarantine_batch(
    spark: SparkSession,
    new_records: DataFrame,
    epoch_id: int,
    pages: DataFrame,
    store: TableStore,
) -> bool:
    """Apply one micro-batch of landed records; False when the epoch was already published."""
    done = store.read("quarantine_epochs", EPOCHS).agg(F.max("epoch")).first()[0]
    if done is not None and done >= epoch_id:
        return False
    candidates = store.read("pending_records", S.FEED_RECORDS).unionByName(
        new_records.select(*S.FEED_RECORDS.fieldNames()))
    waiting = candidates.join(pages.select("fetch_id"), "fetch_id", "left_anti").distinct()
    fetches = pages.where(is_successful(pages)).select("fetch_id", "pipeline_name", "page_offset")
    typed = parse_landed(records_of(candidates, fetches), extra=["record"]).join(fetches, "fetch_id", "inner")
    rejects = (typed.where(F.size("invalid_fields") > 0)
               .select("pipeline_name", "fetch_id", (F.col("page_offset") + F.col("rec_index")).alias("pos"),
                       "record", "invalid_fields"))
    seen = store.read("quarantine", S.QUARANTINE).select("fetch_id", "pos")
    fresh = rejects.join(seen, ["fetch_id", "pos"], "left_anti")
    stage = store.stage()
    stage.append("quarantine", fresh, S.QUARANTINE)
    stage.write("pending_records", waiting, S.FEED_RECORDS)
    stage.append("quarantine_epochs", rows_frame(spark, [(int(epoch_id),)], EPOCHS), EPOCHS)
    stage.commit()
    return True


def start_quarantine_stream(
    spark: SparkSession,
    pages_path: str,
    records_path: str,
    store: TableStore,
    checkpoint: str,
    files_per_trigger: int = FILES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the quarantine stream; with ``available_now`` it consumes what has landed and stops."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        pages = spark.read.schema(S.FEED_PAGES).parquet(pages_path)
        quarantine_batch(spark, batch.where("NOT page_row"), epoch_id, pages, store)

    landed = landed_stream(spark, records_path, S.FEED_RECORDS, files_per_trigger).withColumn("page_row", F.lit(False))
    arrived = landed_stream(spark, pages_path, S.FEED_PAGES, files_per_trigger).select("fetch_id", F.lit(True).alias("page_row"))
    stream = landed.unionByName(arrived, allowMissingColumns=True)
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
