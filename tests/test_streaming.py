"""The streaming write-back ends in the same incentive table as the batch
write-back, whatever the arrival of the priced lines: split into several
files, taken one file per micro-batch, and restarted halfway from its
checkpoint."""

from __future__ import annotations

from pyspark.sql import functions as F

from bidlens.operators import publish
from bidlens.plans.build import BidData
from bidlens.sources import storage
from bidlens.streaming import publish_stream

from compare import assert_same_frames


def _write_parts(response, folder: str, parts: int) -> None:
    response.repartition(parts).write.mode("errorifexists").parquet(folder)


def test_stream_in_pieces_with_restart_equals_batch(spark, odd_dir):
    d = BidData(spark, odd_dir)
    work = storage.run_folder(spark, "stream-test")
    incoming, winners, checkpoint = f"{work}/incoming", f"{work}/winners", f"{work}/checkpoint"
    halves = d.response.randomSplit([0.5, 0.5], seed=7)

    _write_parts(halves[0], f"{incoming}/first", 3)
    first = publish_stream.read_response_stream(spark, incoming, max_files=1, recursive=True)
    publish_stream.start_winner_stream(first, d.accessorial, winners, checkpoint).awaitTermination()
    after_first = spark.read.parquet(winners).select("batch_id").distinct().count()
    assert after_first >= 3

    _write_parts(halves[1], f"{incoming}/second", 3)
    again = publish_stream.read_response_stream(spark, incoming, max_files=1, recursive=True)
    publish_stream.start_winner_stream(again, d.accessorial, winners, checkpoint).awaitTermination()
    assert spark.read.parquet(winners).select("batch_id").distinct().count() > after_first

    streamed = publish_stream.publish_from_winners(spark, d.incentive_cell, winners)
    batch, _ = publish.publish_incentives(d.incentive_cell, d.response, d.accessorial)
    assert assert_same_frames(streamed, batch) == d.incentive_cell.count()


def test_batch_write_back_is_idempotent(spark, odd_dir):
    d = BidData(spark, odd_dir)
    once, _ = publish.publish_incentives(d.incentive_cell, d.response, d.accessorial)
    twice, _ = publish.publish_incentives(once, d.response, d.accessorial)
    assert assert_same_frames(twice, once) == d.incentive_cell.count()
    changed = publish.write_back_changes(
        once, publish.incentive_updates(d.response, d.accessorial, with_count=False)
    )
    assert changed.count() == 0
    assert once.filter(F.col("NCV_DTR_DAT_TYP_CD") != "P").count() == d.incentive_cell.filter(
        F.col("NCV_DTR_DAT_TYP_CD") != "P"
    ).count()
