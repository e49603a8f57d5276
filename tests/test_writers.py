"""Records handed to a writer outside Spark: once each, in order, also when a micro-batch is replayed."""

from __future__ import annotations

import os
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from conftest import scale_dir
from keyflow.sources.topics import read_topic
from keyflow.streaming.runner import run_available, start, topic_stream
from keyflow.streaming.writers import RecordWriter, each_record

# The writer is sent to workers by value, since they can't import this file.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Lines(RecordWriter):
    """Writes a part's records to a file on closing; stops once at a given record."""

    def __init__(self, folder: str, stop_at: tuple[int, int]):
        self.folder, self.stop_at = folder, stop_at

    def open(self, batch_id, part):
        self.name, self.lines = f"{batch_id}-{part}", []

    def process(self, record):
        stopped = os.path.join(self.folder, "stopped")
        if (record.partition, record.offset) == self.stop_at and not os.path.exists(stopped):
            open(stopped, "w").close()
            raise ConnectionError("made up for the test")
        self.lines.append(f"{record.partition} {record.offset}\n")

    def close(self, error):
        with open(os.path.join(self.folder, "log"), "a") as log:
            log.write(f"{'failed' if error else 'done'} {self.name}\n")
        if error is None:
            with open(os.path.join(self.folder, f"part-{self.name}"), "a") as out:
                out.writelines(self.lines)


def test_each_record_is_written_once_although_a_batch_is_replayed(spark, tmp_path):
    base = scale_dir("sf0.001")
    expected = sorted(map(tuple, read_topic(spark, base, "order_notes").select("partition", "offset").collect()))
    writer = Lines(str(tmp_path), expected[-1])

    def run():
        notes = topic_stream(spark, base, "order_notes").select("partition", "offset").repartition(8, F.col("partition"))
        return run_available(start(notes, f"{tmp_path}/checkpoint", "append", sink=each_record(writer, f"{tmp_path}/sink", ["offset"])))

    with pytest.raises(Exception, match="made up for the test"):
        run()
    run()
    log = (tmp_path / "log").read_text().splitlines()
    done = [line for line in log if line.startswith("done")]
    assert any(line.startswith("failed") for line in log) and len(done) == len(set(done)) > 1

    files = [[tuple(map(int, line.split())) for line in f.read_text().splitlines()] for f in tmp_path.glob("part-*")]
    assert sorted(r for rows in files for r in rows) == expected
    assert all([o for _, o in rows] == sorted(o for _, o in rows) for rows in files)
