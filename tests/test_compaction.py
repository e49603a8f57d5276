"""Changelogs kept compacted: updates rewrite only what new records touch and equal a full compaction."""

from __future__ import annotations

import pytest

from conftest import scale_dir, topic
from keyflow.operators.tables import CompactedChangelog, compact
from keyflow.sources.topics import read_topic


def rows(frame):
    return sorted(map(str, frame.collect()))


def test_an_update_rewrites_only_the_ranges_of_its_keys(spark, tmp_path):
    changes = read_topic(spark, scale_dir("sf0.01"), "profile_changes")
    cut = changes.approxQuantile("offset", [0.99], 0)[0]
    kept = CompactedChangelog(spark, str(tmp_path / "c"), ranges=64)
    assert kept.read() is None
    assert len(kept.update(changes.where(f"offset <= {cut}"))) == 64
    new = changes.where(f"offset > {cut}")
    assert 0 < new.count() <= 0.02 * changes.count()
    few = new.limit(20).cache()
    before = set(kept.read().inputFiles())
    touched = kept.update(few)
    after = set(kept.read().inputFiles())
    assert 0 < len(touched) <= 20 and len(before - after) == len(touched)
    kept.update(new)
    assert rows(kept.read()) == rows(compact(changes))
    assert kept.update(new.where("false")) == []


def test_a_failed_update_changes_nothing(spark, tmp_path):
    # Changes made up for the test.
    kept = CompactedChangelog(spark, str(tmp_path / "c"), ranges=4)
    kept.update(topic(spark, [("a", "1", 0, 1, 0), ("b", "1", 0, 2, 0)]))
    before = rows(kept.read())
    bad = topic(spark, [("a", "2", 0, 3, 0)]).selectExpr("key", "CASE WHEN offset = 3 THEN raise_error('stopped') END AS value", "topic", "partition", "offset", "timestamp")
    with pytest.raises(Exception, match="stopped"):
        kept.update(bad)
    assert rows(kept.read()) == before
    kept.update(topic(spark, [("a", "2", 0, 3, 0)]))
    assert {(r.key.decode(), r.value.decode()) for r in kept.read().collect()} == {("a", "2"), ("b", "1")}


def test_tombstones_expire_when_their_range_is_rewritten(spark, tmp_path):
    # Changes made up for the test, an hour apart.
    hour = 3_600_000
    kept = CompactedChangelog(spark, str(tmp_path / "c"), ranges=1, keep_deletes="2 hours")
    kept.update(topic(spark, [("a", "1", 0, 1, 0), ("b", None, 0, 2, hour), ("a", None, 0, 3, hour), (None, "x", 0, 4, hour)]))
    assert {r.key.decode() for r in kept.read().collect()} == {"a", "b"}
    kept.update(topic(spark, [("b", "2", 0, 5, 4 * hour)]))
    assert {r.key.decode() for r in kept.read().collect()} == {"b"}
    kept.update(topic(spark, [("b", None, 0, 6, 5 * hour)]))
    kept.update(topic(spark, [("b", None, 0, 6, 5 * hour), ("b", None, 0, 7, hour)]))
    assert kept.read() is None  # its last record is a tombstone that is too old
    kept.update(topic(spark, [("c", "1", 0, 8, 6 * hour)]))
    assert kept.read().count() == 1
