"""Seat usage kept current as pings arrive: last day of use and the idle report.

The per-seat maximum is a streaming aggregation whose state lives in the
checkpoint folder and survives restarts; a late event older than the current
value changes nothing.  Each micro-batch appends the rows it updated; the
current value of a seat is the maximum over all appended rows, which is the
same whether or not a batch was replayed after a failure.  Compaction reduces the
rows of finished batches to one per seat, so reads do not grow with their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seatwise.functions.columns import DEFAULT_AS_OF, DEFAULT_DAYS, cutoff_date
from seatwise.operators.reports import by_waste, idle_report
from seatwise.operators.usage import seat_pairs
from seatwise.schemas import SEAT_KEY
from seatwise.sources import files

K = SEAT_KEY


def start_appending(df: DataFrame, out_root: str, checkpoint_path: str, mode: str, processing_time=None) -> StreamingQuery:
    """Run a stream that appends each micro-batch's rows below `out_root`.

    Used for outputs that repeated rows cannot change (maxima, sets, latest
    values), so a batch replayed after a failure needs no clean-up.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{out_root}/batch_id={batch_id}")

    writer = (
        df.writeStream.outputMode(mode)
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def _seated(stream: DataFrame, seats: DataFrame | None) -> DataFrame:
    """Keep only events of seat pairs, so streaming state is bounded by the seat table.

    A stream-static semi-join: events of pairs without a seat contribute
    nothing to last use, and pings from accounts without seats (integration
    accounts) never enter the state.
    """
    if seats is None:
        return stream
    return stream.join(seat_pairs(seats), K, "left_semi")


def start_seat_last_used(
    stream: DataFrame,
    state_path: str,
    checkpoint_path: str,
    processing_time: str | None = None,
    seats: DataFrame | None = None,
) -> StreamingQuery:
    """Maintain the latest event_date of every (subscription_id, user_id) pair.

    With `seats`, only seat pairs are kept in the state.
    """
    latest = (
        _seated(stream.where(F.col("user_id").isNotNull()), seats)
        .groupBy(*K)
        .agg(F.max("event_date").alias("last_used_date"))
    )
    return start_appending(latest, f"{state_path}/updates", checkpoint_path, "update", processing_time)


def _known_last_used(spark: SparkSession, state_path: str, upto: int | None = None) -> DataFrame | None:
    """Latest use per pair: the last compaction and the batches after it, up to batch `upto`."""
    compacted = max((n for n in _numbers(spark, f"{state_path}/compacted")
                     if files.is_committed(spark, f"{state_path}/compacted/upto={n}")), default=-1)
    batches = [n for n in _numbers(spark, f"{state_path}/updates") if n > compacted and (upto is None or n <= upto)]
    paths = [f"{state_path}/updates/batch_id={n}" for n in batches]
    if compacted >= 0:
        paths.append(f"{state_path}/compacted/upto={compacted}")
    if not paths:
        return None
    rows = spark.read.schema("subscription_id bigint, user_id bigint, last_used_date date").parquet(*paths)
    return rows.groupBy(*K).agg(F.max("last_used_date").alias("last_used_date"))


def _numbers(spark: SparkSession, path: str) -> list[int]:
    return [int(name.split("=")[1]) for name in files.list_names(spark, path) if "=" in name]


def compact_seat_last_used(spark: SparkSession, state_path: str) -> None:
    """Write one row per pair for all batches but the newest, which may still be written or replayed.

    Safe to run while the stream runs, on any schedule; a compaction that stopped
    part way is ignored.
    """
    upto = max(_numbers(spark, f"{state_path}/updates"), default=0) - 1
    if upto > max(_numbers(spark, f"{state_path}/compacted"), default=-1):
        _known_last_used(spark, state_path, upto).write.parquet(f"{state_path}/compacted/upto={upto}")


def current_seat_last_used(spark: SparkSession, seats: DataFrame, state_path: str) -> DataFrame:
    """Every seat pair with its latest day of use so far, null when never used."""
    pairs = seat_pairs(seats)
    known = _known_last_used(spark, state_path)
    if known is None:
        return pairs.withColumn("last_used_date", F.lit(None).cast("date"))
    return pairs.join(known, K, "left").select(*K, "last_used_date")


def start_recent_use(
    stream: DataFrame,
    used_path: str,
    checkpoint_path: str,
    as_of=DEFAULT_AS_OF,
    days: int = DEFAULT_DAYS,
    processing_time: str | None = None,
    seats: DataFrame | None = None,
) -> StreamingQuery:
    """Maintain the set of pairs used on or after the cutoff (stateful distinct).

    With `seats`, only seat pairs are kept in the state.
    """
    cutoff = cutoff_date(as_of, days)
    used = (
        _seated(stream.where(F.col("user_id").isNotNull() & (F.col("event_date") >= F.lit(cutoff))), seats)
        .select(*K)
        .dropDuplicates(K)
    )
    return start_appending(used, used_path, checkpoint_path, "append", processing_time)


def current_idle_subscriptions(
    spark: SparkSession,
    subscriptions: DataFrame,
    tools: DataFrame,
    seats: DataFrame,
    used_path: str,
) -> DataFrame:
    """The idle report from the recent-use pairs seen so far.

    Late events only add used pairs, so they can remove rows or lower idle
    counts but never add rows.
    """
    pairs = seat_pairs(seats)
    if files.exists(spark, used_path):
        used = spark.read.parquet(used_path).select(*K).distinct().withColumn("_used", F.lit(True))
        flags = pairs.join(used, K, "left")
    else:
        flags = pairs.withColumn("_used", F.lit(None).cast("boolean"))
    counts = flags.groupBy("subscription_id").agg(
        F.count(F.lit(1)).alias("total_seats"),
        F.count_if(F.col("_used").isNull()).alias("idle_seats"),
    )
    return by_waste(idle_report(counts, subscriptions, tools))
