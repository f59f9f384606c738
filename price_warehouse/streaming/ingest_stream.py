"""The strict bronze ingest as a restartable stream over landed page rows.

A page row lands after all of its records, so the stream reads ``feed_pages`` as a
stream and, for each micro-batch of newly landed fetches, reads their records
from ``feed_records``. Bronze, audit, cursor and the stream's own progress are
published as one version of the table store:

* whole pages only, with the result of a batch run in (page_offset, fetch_id) order;
* a micro-batch whose epoch is already published is skipped, so a restart from
  the checkpoint never applies or audits a batch twice;
* each bronze row remembers which pages gave it its first and its last values, so a page
  that lands late is merged in place, whatever came before it. Only the batch ids behind it
  are written anew; no record is read twice;
* an invalid page takes back what later pages had brought. Only then are the pages before
  it read again.

No event-time watermark is used: an old arrival day merges like any other.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from price_warehouse import schemas as S
from price_warehouse.operators.batches import POSITIONS_PER_BLOCK, batch_summary, mark_kept
from price_warehouse.operators.merge import fold_pages
from price_warehouse.operators.ordinals import numbered_in_order
from price_warehouse.plans.bronze import batch_audit_rows, pipeline_batches
from price_warehouse.plans.jobs import BRONZE_PARTITION_NAME, bronze_partition
from price_warehouse.plans.tables import TableStore, empty_table, path_is_file, rows_frame, saved
from price_warehouse.sources.landed import is_successful

#: Landed files that a micro-batch takes at most. Each one publishes a version of all its tables, so
#: a backlog is taken in few large micro-batches instead of one for each file.
FILES_PER_TRIGGER = 100

PROGRESS = T.StructType([T.StructField("epoch", T.LongType())])

#: Order of a batch: its page's offset, then its fetch.
_ORDER = T.StructType([T.StructField("page_offset", T.LongType()), T.StructField("fetch_id", T.LongType())])
#: Bronze with the batches that its first and its last values come from. Readers of bronze leave them out.
ORDERED_BRONZE = T.StructType(S.BRONZE.fields + [T.StructField("first_batch", _ORDER), T.StructField("last_batch", _ORDER)])

LANDED_BATCHES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("pipeline_name", T.StringType()),
    T.StructField("source_api", T.StringType()),
    T.StructField("page_offset", T.LongType()),
    T.StructField("limit_used", T.IntegerType()),
    T.StructField("total", T.LongType()),
    T.StructField("last_pos", T.LongType()),
    T.StructField("valid", T.BooleanType()),
    T.StructField("raw_records", T.LongType()),
    T.StructField("duplicate_records", T.LongType()),
])


def _order() -> Column:
    return F.struct("page_offset", "fetch_id")


def _before(order: tuple | None, column: Column | None = None) -> Column:
    """Whether a batch comes before another one; every batch does if that is None."""
    if order is None:
        return F.lit(True)
    return (_order() if column is None else column) < F.struct(F.lit(order[0]).cast("long").alias("page_offset"), F.lit(order[1]).cast("long").alias("fetch_id"))


def merged(rows: DataFrame) -> DataFrame:
    """One bronze row per key out of rows that stand for different batches, in any order.

    Commodity and grade come from the earliest batch, prices from the latest.
    """
    first, last = ["commodity", "grade", "first_batch"], [*S.PRICE_COLUMNS, "batch_id", "last_batch"]
    folded = rows.groupBy(*S.PRICE_KEY).agg(F.min_by(F.struct(*first), "first_batch").alias("_first"), F.max_by(F.struct(*last), "last_batch").alias("_last"))
    return folded.select(*S.PRICE_KEY, "_first.*", "_last.*").select(*ORDERED_BRONZE.fieldNames())


def _folded(marked: DataFrame, until: tuple | None) -> DataFrame:
    """Bronze rows of the given pages' records alone, as far as the pages come before ``until``."""
    rows = marked.where(~F.col("key_invalid")).withColumns({"order": _order(), "batch_id": F.lit(None).cast("long")}).where(_before(until))
    folded = fold_pages(rows, S.PRICE_KEY, ["commodity", "grade"], [*S.PRICE_COLUMNS, "batch_id"], batch_col="order")
    return (folded.withColumns({"first_batch": F.col("_first_order.order"), "last_batch": F.col("_last_order.order")})
            .select(*ORDERED_BRONZE.fieldNames()))


def _typed(pages: DataFrame, records: DataFrame, pipeline: str) -> tuple[DataFrame, DataFrame]:
    # Records land fetch by fetch, so with these bounds the scan skips files and row groups of other micro-batches.
    first, last = pages.agg(F.min("fetch_id"), F.max("fetch_id")).first()
    batches, typed = pipeline_batches(pages, records.where(F.col("fetch_id").between(first, last)), pipeline)
    return batches, saved(mark_kept(typed), "typed_records")


def apply_landed_pages(
    spark: SparkSession,
    new_pages: DataFrame,
    epoch_id: int,
    records: DataFrame,
    store: TableStore,
    run_ts: datetime,
    pipeline: str = S.CURRENT_PIPELINE,
) -> int | None:
    """Apply one micro-batch of landed page rows; returns its version, or None when it was already published."""
    progress = store.read("stream_progress", PROGRESS).first()
    if progress is not None and progress["epoch"] >= epoch_id:
        return None
    mine = new_pages.where(is_successful(new_pages) & (F.col("pipeline_name") == pipeline))
    batches, marked = _typed(mine, records, pipeline)
    ends = marked.groupBy("fetch_id").agg(F.max("pos").alias("last_pos"))
    new = batches.join(batch_summary(marked), "fetch_id").join(ends, "fetch_id")
    new = saved(new.select(*[F.col(f.name).cast(f.dataType) for f in LANDED_BATCHES.fields]), "landed_batches")
    known = store.read("landed_batches", LANDED_BATCHES)
    landed = known.unionByName(new)

    blocked = landed.agg(F.min(F.when(~F.col("valid"), _order()))).first()[0]
    first_new = new.agg(F.min(_order())).first()[0]
    stored = store.read("bronze", ORDERED_BRONZE)
    last_applied = known.where(_before(known.agg(F.min(F.when(~F.col("valid"), _order()))).first()[0])).agg(F.max(_order())).first()[0]
    taken_back = blocked is not None and last_applied is not None and blocked < last_applied
    in_order = not taken_back and (first_new is None or last_applied is None or first_new > last_applied)

    numbered = landed.where(_before(blocked)).withColumn("_blk", F.floor(F.col("page_offset") / F.lit(POSITIONS_PER_BLOCK)))
    numbered = saved(numbered_in_order(numbered, ["_blk", "page_offset", "fetch_id"], "batch_id"), "numbered_batches")
    if taken_back:
        pages = store.read("landed_pages", S.FEED_PAGES).unionByName(new_pages.select(*S.FEED_PAGES.fieldNames()))
        _, marked = _typed(pages.where((F.col("page_offset") <= blocked[0])), records, pipeline)
        stored = empty_table(spark, ORDERED_BRONZE)
    changes = _folded(marked, blocked)
    if in_order and store.has("bronze"):
        # Only the months of the new rows are merged and written; no other batch id moves.
        months = {f"{BRONZE_PARTITION_NAME}={r[0]}" for r in changes.select(bronze_partition()).distinct().collect()}
        stored = store.read("bronze", ORDERED_BRONZE, partitions=months)
    ids = numbered.select(F.col("fetch_id").alias("_fetch"), F.col("batch_id").alias("_id"))
    bronze = merged(stored.unionByName(changes)).withColumn("_fetch", F.col("last_batch.fetch_id")).join(ids, "_fetch").withColumn("batch_id", F.col("_id"))

    stage = store.stage()
    stage.write_partitions("bronze", bronze, ORDERED_BRONZE, bronze_partition(), whole=not in_order or not store.has("bronze"))
    audited = numbered.join(new.select("fetch_id"), "fetch_id", "left_semi") if in_order else numbered
    (stage.append if in_order else stage.write)("audit", batch_audit_rows(audited.withColumn("applied", F.lit(True)), run_ts), S.AUDIT)
    cursors = store.read("ingest_cursors", S.INGEST_CURSORS).where(F.col("pipeline_name") != pipeline)
    cursor = numbered.agg(F.coalesce(F.max("last_pos") + 1, F.lit(0)).alias("last_offset"), F.min_by("total", "batch_id").alias("total_records")).select(
        F.lit(pipeline).alias("pipeline_name"), "last_offset", "total_records", F.lit(run_ts).cast("timestamp").alias("last_run_at"))
    stage.write("ingest_cursors", cursors.unionByName(cursor), S.INGEST_CURSORS)
    stage.append("landed_batches", new, LANDED_BATCHES)
    stage.append("landed_pages", new_pages, S.FEED_PAGES)
    stage.write("stream_progress", rows_frame(spark, [(int(epoch_id),)], PROGRESS), PROGRESS)
    return stage.commit()


def landed_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """A streaming read of a landed table: a folder of Parquet files, or one Parquet file."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    if path_is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def start_ingest_stream(
    spark: SparkSession,
    pages_path: str,
    records_path: str,
    store: TableStore,
    checkpoint: str,
    run_ts: datetime,
    pipeline: str = S.CURRENT_PIPELINE,
    files_per_trigger: int = FILES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it consumes what has landed and stops."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        records = spark.read.schema(S.FEED_RECORDS).parquet(records_path)
        apply_landed_pages(spark, batch, epoch_id, records, store, run_ts, pipeline)

    stream = landed_stream(spark, pages_path, S.FEED_PAGES, files_per_trigger)
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
