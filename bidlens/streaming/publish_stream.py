"""Incremental write-back of priced response lines.

Response lines arrive as a stream (new files in a folder), in any order and
batch size. The job keeps the winning rounded price triple per (bid, group)
as streaming state, and every micro-batch appends the groups whose winner
was touched to a winners table. The next incentive table is then the batch
write-back with the winners table as its updates:

* the greatest-triple rule is a ``max``, which is commutative and
  idempotent, so arrival order never matters and a micro-batch replayed
  after a restart (at-least-once) changes nothing;
* progress is committed in the stream's checkpoint folder, so a restart
  resumes from the last committed batch.

The winners table is kept in generations. Batches are appended to the newest one. After
``compact_after`` batches its winners are written as the next generation, one row per
group, so a reader never has more files before it than those batches wrote. A generation
counts once it is complete; a run that stops while writing one goes on with the one before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bidlens.operators.publish import (
    PRICES,
    apply_updates,
    exclude_accessorial_groups,
    rollout_gate,
    rounded_candidates,
    split_accessorials,
)
from bidlens.settings import DEFAULT_ROLLOUT, Rollout
from bidlens.sources.schemas import BID, GRP, SCHEMAS
from bidlens.sources.storage import file_system


#: Batches appended to a generation of the winners table before the next one is written.
COMPACT_AFTER = 100


def newest_generation(spark: SparkSession, winners_path: str) -> tuple[int, str] | None:
    """(first batch, folder) of the newest complete generation, if there is one."""
    files, root = file_system(spark, winners_path)
    if not files.exists(root):
        return None
    names = [status.getPath().getName() for status in files.listStatus(root)]
    complete = [name for name in names if files.exists(file_system(spark, f"{winners_path}/{name}/_SUCCESS")[1])]
    found = [(int(name.removeprefix("generation=").rsplit("-", 1)[0]), f"{winners_path}/{name}") for name in complete]
    return max(found, default=None)


def read_response_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    max_files: int | None = None,
    recursive: bool = False,
) -> DataFrame:
    """Response files of ``folder`` as a stream with the declared schema;
    ``recursive`` also takes files of its sub-folders (e.g. one per day)."""
    reader = spark.readStream.schema(SCHEMAS["response"]).option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(folder)


def streaming_winners(response: DataFrame, accessorial: DataFrame, rollout: Rollout = DEFAULT_ROLLOUT) -> DataFrame:
    """Stateful aggregate: the greatest rounded triple per (bid, group) over
    all rollout product lines seen so far (accessorial groups excluded by a
    stream-static anti join)."""
    _, product_lines = split_accessorials(rollout_gate(response, rollout))
    kept = exclude_accessorial_groups(product_lines, accessorial)
    triple = F.struct(*[F.col(p) for p in PRICES])
    return rounded_candidates(kept).groupBy(BID, GRP).agg(F.max(triple).alias("_best"))


def start_winner_stream(
    response: DataFrame,
    accessorial: DataFrame,
    winners_path: str,
    checkpoint: str,
    rollout: Rollout = DEFAULT_ROLLOUT,
    available_now: bool = True,
    compact_after: int = COMPACT_AFTER,
) -> StreamingQuery:
    """Starts the stream that appends each batch's updated winners to
    ``winners_path``, which is first created empty with its schema.
    Appending is safe to replay because readers take the maximum per
    group."""

    spark = response.sparkSession
    made: list[str] = []

    def next_generation(winners: DataFrame, batch_id: int) -> None:
        made.append(f"{winners_path}/generation={batch_id}-{uuid.uuid4().hex[:8]}")
        winners.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("errorifexists").parquet(made[-1])
        if len(made) > 2:  # the one before may still have readers
            files, folder = file_system(spark, made.pop(0))
            files.delete(folder, True)

    if newest_generation(spark, winners_path) is None:
        columns = f"{BID} string, {GRP} string, " + ", ".join(f"{p} double" for p in PRICES)
        next_generation(spark.createDataFrame([], columns), -1)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        started, folder = newest_generation(spark, winners_path)
        batch.select(BID, GRP, *[F.col(f"_best.{p}").alias(p) for p in PRICES]).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        ).write.mode("append").parquet(folder)
        if batch_id - started >= compact_after:
            next_generation(current_winners(spark, winners_path), batch_id)

    writer = (
        streaming_winners(response, accessorial, rollout)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(append_batch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_winners(spark: SparkSession, winners_path: str) -> DataFrame:
    """Winning triple per (bid, group) over every appended batch."""
    appended = spark.read.parquet(newest_generation(spark, winners_path)[1])
    best = appended.groupBy(BID, GRP).agg(F.max(F.struct(*[F.col(p) for p in PRICES])).alias("_best"))
    return best.select(BID, GRP, *[F.col(f"_best.{p}").alias(p) for p in PRICES])


def publish_from_winners(spark: SparkSession, cells: DataFrame, winners_path: str) -> DataFrame:
    """Next state of the incentive table from the streamed winners. The
    winners table exists (empty) from the moment the stream starts."""
    return apply_updates(cells, current_winners(spark, winners_path))
