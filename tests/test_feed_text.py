"""Raw landed text files read as numbered feed lines and decoded."""

from __future__ import annotations

import os

from flightlake.plans import ingest
from flightlake.sources.feed import read_feed_text, read_feed_text_stream

# Made-up receiver output for the test: two good messages, a cut line, and a
# carriage return inside a field; the file ends with a newline.
LINES = [
    "MSG,3,1,7,A0A6D4,7,2023/12/31,17:06:29.165,2023/12/31,17:06:29.165,,1050,,,39.84162,-98.09458,,,,,,0\r",
    "MSG,4,1,46,A44847,46,2023/12/31,17:03:52.824,2023/12/31,17:03:52.824,,,101,1,,,-1856,,,,,0\r",
    "MSG,3,1,7,A0A6",
    "MSG,1,1,7,A0A\r6D4,7,2023/12/31,17:06:30.000,2023/12/31,17:06:30.000,TST5    ,,,,,,,,,,,0\r",
]


def test_text_files_keep_line_numbers(spark, scratch):
    path = os.path.join(scratch, "landing")
    os.makedirs(path)
    with open(os.path.join(path, "sbs-00-0900.txt"), "w", newline="") as fh:
        fh.write("\n".join(LINES) + "\n")
    feed = read_feed_text(spark, path)
    rows = sorted(feed.collect(), key=lambda r: r.line_no)
    assert [r.line_no for r in rows] == [1, 2, 3, 4]
    assert [r.line for r in rows] == LINES
    assert all(r.received_at is not None for r in rows)
    counts = ingest.ingest_counts_of(feed).first()
    assert (counts.lines_read, counts.rows_added, counts.rows_rejected) == (4, 3, 1)
    stored = {r.transmission_type: r for r in ingest.stored_rows(feed).collect()}
    assert stored[1].hex_ident == "A0A6D4" and stored[1].n_num is not None


def test_a_large_file_is_read_by_several_tasks(spark, scratch):
    """Made-up lines of many lengths, some blank, with a carriage return inside."""
    files = {f"feed-{k}.txt": [f"{i}\r{'x' * (i * 7 % 90)}" if i % 11 else "" for i in range(4000 * k)] for k in (1, 3)}
    for name, lines in files.items():
        with open(os.path.join(scratch, name), "w", newline="") as out:
            out.write("\n".join(lines) + "\n" * (name == "feed-1.txt"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        feed = read_feed_text(spark, scratch)
        assert feed.rdd.getNumPartitions() > 10
        found = {(os.path.basename(r.source_file), r.line_no): r.line for r in feed.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == {(name, k): line for name, lines in files.items() for k, line in enumerate(lines, 1)}


def _streamed(spark, landing, name):
    """The lines of all landed files, and the plan of the batch that read them."""
    found = []

    def keep(batch, batch_id):
        found.extend((os.path.basename(r.source_file), r.line_no, r.line) for r in batch.collect())

    lines = read_feed_text_stream(spark, landing)
    query = lines.writeStream.foreachBatch(keep).option("checkpointLocation", name).trigger(availableNow=True).start()
    query.awaitTermination()
    return sorted(found), query._jsq.explainInternal(True)


def test_streamed_files_are_taken_apart_once(spark, scratch):
    """Made-up files with every kind of ending; no line carries the text of its whole file along."""
    texts = {"a": "", "b": "\n", "c": "x\r\n\ny", "d": "x\n\n", "e": "\r\r\n"}
    os.makedirs(os.path.join(scratch, "landing"))
    for name, text in texts.items():
        with open(os.path.join(scratch, "landing", name), "w", newline="") as out:
            out.write(text)
    found, plan = _streamed(spark, os.path.join(scratch, "landing"), os.path.join(scratch, "checkpoint"))
    assert found == [("b", 1, ""), ("c", 1, "x\r"), ("c", 2, ""), ("c", 3, "y"), ("d", 1, "x"), ("d", 2, ""), ("e", 1, "\r\r")]
    after_split = plan.split("Optimized Logical Plan")[1].split("Generate")[0]
    assert "line" in after_split and "value#" not in after_split
