"""Streaming jobs over the review log as it lands.

Each job reads the log with a fixed schema as a file stream, keeps its state
in the checkpoint folder it is given, and writes to a sink that a restart
cannot double: an exactly-once file sink for appends, and a keyed table
(sinks.KeyedTable) for aggregates in update mode.  Run them continuously
with a processing-time trigger, or to the end of what has landed with
`run_available`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens import schemas
from reviewlens.functions.expressions import channel_of, epoch_day, epoch_hour_text, epoch_unix_day
from reviewlens.sources.tables import is_file
from reviewlens.streaming.sinks import KeyedTable

SUBMISSION_COLUMNS = [f.name for f in schemas.SUBMISSIONS.fields]

# Keys of the tables that the aggregating streams keep current.
PRODUCT_KEY = ["goods_id"]
HOURLY_KEY = ["window_start", "channel", "status"]
ALERT_KEY = ["mall_id", "day"]
BACKLOG_KEY = ["channel"]
REJECTION_KEY = ["submission_id"]

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def landed_log(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The submission log as a stream of landed files (a folder or one file)."""
    if is_file(spark, path):
        # A file stream needs a folder or a glob; a one-character class makes
        # the glob match exactly this file.
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schemas.SUBMISSIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def unique_submissions(stream: DataFrame) -> DataFrame:
    """Each submission_id once.  The state holds every id seen, so a copy that
    lands days later is still dropped."""
    return stream.dropDuplicates(["submission_id"])


def run_available(query: StreamingQuery) -> None:
    query.awaitTermination()


def _start(df: DataFrame, checkpoint: str, once: bool, sink) -> StreamingQuery:
    """Start a stream whose state lies in RocksDB: ids are kept for ever, so
    they must not have to fit in the executors' memory."""
    w = df.writeStream.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="1 minute")
    conf = df.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return sink(w).start()
    finally:
        conf.set(STATE_STORE, before)


def start_dedup(stream: DataFrame, out_path: str, checkpoint: str,
                once: bool = True) -> StreamingQuery:
    """Append each new submission once to a Parquet table (exactly-once file sink)."""
    dedup = unique_submissions(stream).select(*SUBMISSION_COLUMNS)
    return _start(dedup, checkpoint, once,
                  lambda w: w.outputMode("append").format("parquet").option("path", out_path))


def _start_keyed(agg: DataFrame, table: KeyedTable, checkpoint: str, once: bool) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)
    return _start(agg, checkpoint, once, lambda w: w.outputMode("update").foreachBatch(write))


def product_state(stream: DataFrame) -> DataFrame:
    """Per goods_id: attempts, and the shop, status and times of its first and last rows.

    A product's rows are ordered by create_time (NULL first), then
    submission_id; a late row that sorts first replaces the first row.
    """
    order = F.struct(F.col("create_time").isNotNull(), F.col("create_time"),
                     F.col("submission_id"))
    first = F.struct(F.col("mall_id").alias("fst_mall_id"),
                     F.col("check_status").alias("fst_check_status"),
                     F.col("sbmt_time").alias("fst_sbmt_time"))
    last = F.struct(F.col("mall_id").alias("lst_mall_id"),
                    F.col("check_status").alias("lst_check_status"),
                    F.col("checked_time").alias("lst_checked_time"))
    return unique_submissions(stream).groupBy("goods_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.min_by(first, order).alias("_f"),
        F.max_by(last, order).alias("_l")).select("goods_id", "attempts", "_f.*", "_l.*")


def hourly_review_counts(stream: DataFrame) -> DataFrame:
    """Review decisions per UTC hour of checked_time, channel and status.

    No watermark: a row landing days late still counts in its hour; the
    state holds one count per (hour, channel, status).
    """
    rows = unique_submissions(stream).where(F.col("checked_time").isNotNull())
    return rows.groupBy(epoch_hour_text("checked_time").alias("window_start"),
                        channel_of("src").alias("channel"),
                        F.col("check_status").alias("status")).agg(
        F.count(F.lit(1)).alias("reviews"))


def shop_rejections_per_day(stream: DataFrame) -> DataFrame:
    rows = unique_submissions(stream).where(
        F.col("mall_id").isNotNull() & (F.col("check_status") == 3)
        & F.col("checked_time").isNotNull())
    return rows.groupBy("mall_id", epoch_day("checked_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rejected"))


def pending_backlog(stream: DataFrame) -> DataFrame:
    """Open submissions (pending, not reviewed) per channel, and the oldest one."""
    rows = unique_submissions(stream).where((F.col("check_status") == 1)
                                            & F.col("checked_time").isNull())
    return rows.groupBy(channel_of("src").alias("channel")).agg(
        F.count(F.lit(1)).alias("open_cnt"), F.min("sbmt_time").alias("oldest_sbmt_time"))


def answered_rejections(stream: DataFrame, days: int = 3) -> DataFrame:
    """Every rejection, and whether its product was submitted again in time.

    In time means later than the review, and on its UTC date or one of the
    days - 1 dates after it.  The state holds four numbers for each attempt of a
    product, so an answer counts however late it lands, or if it lands before
    the rejection; copies of a submission are equal and fall together.
    """
    attempt = F.struct("submission_id", "mall_id", "sbmt_time",
                       F.when(F.col("check_status") == 3, F.col("checked_time")).alias("rejected_at"))
    products = stream.groupBy("goods_id").agg(F.collect_set(attempt).alias("attempts"))
    rejections = products.select("goods_id", "attempts", F.explode(
        F.filter("attempts", lambda a: a["rejected_at"].isNotNull())).alias("r"))
    last_day = epoch_unix_day("r.rejected_at") + (days - 1)
    answered = F.exists("attempts", lambda a: F.coalesce(
        (a["submission_id"] != F.col("r.submission_id")) & (a["sbmt_time"] > F.col("r.rejected_at"))
        & (epoch_unix_day(a["sbmt_time"]) <= last_day), F.lit(False)))
    return rejections.select("r.submission_id", "r.mall_id", "goods_id", "r.rejected_at",
                             F.date_from_unix_date(last_day).cast("string").alias("last_day"),
                             answered.alias("answered"))


def unanswered_rejections(rejections: DataFrame, today: str | None = None) -> DataFrame:
    """The report from the table that start_unanswered_rejections keeps.

    A rejection appears on the day after its last_day and goes again if an
    answer lands late.  Without `today` all days count as over.
    """
    due = F.lit(True) if today is None else F.col("last_day") < today
    return rejections.where(~F.col("answered") & due).drop("answered")


def start_product_lifecycle(stream: DataFrame, out_path: str, checkpoint: str,
                            once: bool = True) -> StreamingQuery:
    spark = stream.sparkSession
    return _start_keyed(product_state(stream), KeyedTable(spark, out_path, PRODUCT_KEY),
                        checkpoint, once)


def start_hourly_review_counts(stream: DataFrame, out_path: str, checkpoint: str,
                               once: bool = True) -> StreamingQuery:
    spark = stream.sparkSession
    table = KeyedTable(spark, out_path, HOURLY_KEY)
    return _start_keyed(hourly_review_counts(stream), table, checkpoint, once)


def start_shop_rejection_alerts(stream: DataFrame, out_path: str, checkpoint: str,
                                threshold: int = 50, once: bool = True) -> StreamingQuery:
    """Raise a (shop, day) alert when its rejections first reach threshold.

    The alert table is keyed by (shop, day): an alert is written once, when
    the count first reaches the threshold, and later batches only refresh its
    count, so a restart never repeats it.
    """
    spark = stream.sparkSession
    table = KeyedTable(spark, out_path, ALERT_KEY)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.where(F.col("rejected") >= threshold), batch_id)
    return _start(shop_rejections_per_day(stream), checkpoint, once,
                  lambda w: w.outputMode("update").foreachBatch(write))


def start_pending_backlog(stream: DataFrame, out_path: str, checkpoint: str,
                          once: bool = True) -> StreamingQuery:
    spark = stream.sparkSession
    return _start_keyed(pending_backlog(stream), KeyedTable(spark, out_path, BACKLOG_KEY),
                        checkpoint, once)


def start_unanswered_rejections(stream: DataFrame, out_path: str, checkpoint: str,
                                once: bool = True) -> StreamingQuery:
    """Keep a table of rejections current; read it through unanswered_rejections."""
    table = KeyedTable(stream.sparkSession, out_path, REJECTION_KEY)
    return _start_keyed(answered_rejections(stream), table, checkpoint, once)
