"""Writers: quarantine folders, messages in file order, text files, watermark choice."""

from __future__ import annotations

import pyarrow.parquet as pq

from conftest import scale_dir
from keyflow.plans import health, lines


def test_quarantine_folders_hold_the_undecodable_records(spark, tmp_path):
    base = scale_dir("sf0.01")
    out = str(tmp_path / "quarantine")
    counts = {r["table_name"]: r["undecodable"] for r in health.topic_health_query(spark, base, out).collect()}
    for table, n in counts.items():
        assert spark.read.parquet(f"{out}/{table}").count() == n


def test_keyed_messages_are_written_in_file_order(spark):
    written = lines.ingest_keyed_lines_query(spark, scale_dir("sf0.01"))
    files = sorted(f.removeprefix("file://") for f in written.inputFiles())
    keys = [k for f in files for k in zip(*(pq.read_table(f)[c].to_pylist() for c in ("source_file", "line_no")))]
    assert keys == sorted(keys) and len(keys) == written.count() > 0


def test_text_files_load_with_line_numbers(spark, tmp_path):
    folder = tmp_path / "drop"
    folder.mkdir()
    # Made-up keyed lines for the test, with a blank line and a line without a comma.
    (folder / "a.txt").write_text('k1,{"orderId":"1","text":"x"}\n\nno comma here\nk2,{"orderId":"2","text":"y, z"}\n')
    df = lines.read_text_files(spark, str(folder))
    rows = sorted((r["line_no"], r["line"]) for r in df.collect())
    assert [n for n, _ in rows] == [1, 2, 3, 4]
    out = sorted(r["out"] for r in lines.log_lines(lines.keyed_messages(df)).collect())
    assert out == ["MessageId: k1, Order(ID:1, Text:x)", "MessageId: k2, Order(ID:2, Text:y, z)"]


def test_watermark_delay_covers_the_worst_lateness(spark):
    report = health.late_record_report_query(spark, scale_dir("sf0.01"))
    worst = report.agg({"max_lateness_ms": "max"}).first()[0]
    delay = health.watermark_delay(report)
    seconds = int(delay.split()[0])
    assert seconds * 1000 >= worst


def test_line_numbers_survive_files_split_over_tasks(spark, tmp_path):
    folder = tmp_path / "big"
    folder.mkdir()
    # Made-up lines for the test; small splits force each file over several tasks.
    for name in ("a", "b"):
        (folder / f"{name}.txt").write_text("".join(f"{name}{i},v{i}\n" for i in range(1, 3001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = lines.read_text_files(spark, str(folder)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    for r in rows:
        name = r["source_file"].rsplit("/", 1)[-1][0]
        assert r["line"] == f"{name}{r['line_no']},v{r['line_no']}"
    assert len(rows) == 6000
