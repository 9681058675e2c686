"""The write-back on a table stored by digit: the same table as from the plain
write-back, with the files of other digits untouched."""

from __future__ import annotations

import os

from bidlens.plans import queries as q
from bidlens.plans.build import BidData
from bidlens.settings import Rollout
from bidlens.sources import incentive_store
from bidlens.sources.snapshot import same_multiset


def files(store):
    return {
        os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
        for folder, _, names in os.walk(store)
        for name in names
        if name.endswith(".parquet")
    }


def test_only_the_files_of_the_rollout_change(spark, sf0001, tmp_path):
    data, store = BidData(spark, sf0001), str(tmp_path / "cells")
    incentive_store.create_store(data.incentive_cell, store)
    before = files(store)
    assert incentive_store.publish_to_store(spark, store, data.response, data.accessorial) == ["1"]
    after = files(store)
    own = {path for path in after if f"{incentive_store.DIGIT}=1/" in path}
    assert own and not own & set(before)
    assert {p: t for p, t in after.items() if p not in own} == {p: t for p, t in before.items() if f"{incentive_store.DIGIT}=1/" not in p}
    assert same_multiset(incentive_store.read_store(spark, store), q.publish_incentives(spark, sf0001))


def test_repeating_a_write_back_changes_no_value(spark, odd_dir, tmp_path):
    data, store = BidData(spark, odd_dir), str(tmp_path / "cells")
    incentive_store.create_store(data.incentive_cell, store)
    for _ in range(2):
        incentive_store.publish_to_store(spark, store, data.response, data.accessorial)
        assert same_multiset(incentive_store.read_store(spark, store), q.publish_incentives(spark, odd_dir))
    before = files(store)
    assert incentive_store.publish_to_store(spark, store, data.response, data.accessorial, Rollout(())) == []
    assert files(store) == before
