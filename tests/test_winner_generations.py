"""The streamed winners stay in a bounded number of files, also when a run stops while
it writes a new generation."""

from __future__ import annotations

import os

from bidlens.operators import publish
from bidlens.plans.build import BidData
from bidlens.streaming import publish_stream

from compare import assert_same_frames


def test_generations_bound_the_files_and_lose_nothing(spark, sf0001, tmp_path):
    data = BidData(spark, sf0001)
    incoming, winners, checkpoint = (str(tmp_path / name) for name in ("incoming", "winners", "checkpoint"))
    expected, _ = publish.publish_incentives(data.incentive_cell, data.response, data.accessorial)
    for i, part in enumerate(data.response.randomSplit([0.5, 0.5], seed=3)):
        part.repartition(5).write.parquet(f"{incoming}/{i}")
        stream = publish_stream.read_response_stream(spark, incoming, max_files=1, recursive=True)
        publish_stream.start_winner_stream(stream, data.accessorial, winners, checkpoint, compact_after=3).awaitTermination()
        started, folder = publish_stream.newest_generation(spark, winners)
        batches = {r[0] for r in spark.read.parquet(folder).select("batch_id").distinct().collect()}
        assert batches and min(batches) >= started and len(batches) <= 3
        # As if the run had stopped while it wrote the next generation: files, but not complete.
        os.makedirs(f"{winners}/generation={started + 1}-stopped")
        assert publish_stream.newest_generation(spark, winners) == (started, folder)
    assert len([n for n in os.listdir(winners) if not n.endswith("stopped")]) <= 4
    assert_same_frames(publish_stream.publish_from_winners(spark, data.incentive_cell, winners), expected)
