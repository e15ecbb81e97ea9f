"""Jobs that go on where they stopped: the stored log and running word counts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.sources import message_log, tables, text_files
from eventide.streaming import word_counts
from eventide.streaming.batches import run_available, write_batch


def test_stored_log_gets_each_missing_record_once(spark, tmp_path):
    columns = "topic STRING, partition INT, offset BIGINT, msg_key BIGINT, value STRING, log_time TIMESTAMP"
    # Made-up payloads; offsets have gaps.
    rows = [("a", 0, o, None, f"v{o}", None) for o in (3, 5, 9, 12)] + [("a", 1, 0, 1, None, None), ("b", 0, 7, 1, "x", None)]
    log, stored = spark.createDataFrame(rows, columns), str(tmp_path / "stored")
    write_batch(log.where("topic = 'a' AND partition = 0 AND offset <= 5"), stored, 0)
    # A run that was cut off: some of its rows are there, the mark of success is not.
    write_batch(log.where("offset = 12"), stored, 1)
    (tmp_path / "stored" / "batch=1" / "_SUCCESS").unlink()
    first = {(r.topic, r.partition): tuple(r)[2:] for r in message_log.catch_up(log, stored).collect()}
    assert first == {("a", 0): (6, 13, 2), ("a", 1): (None, 1, 1), ("b", 0): (None, 8, 1)}
    assert sorted(r.offset for r in message_log.stored_log(spark, stored).collect()) == [0, 3, 5, 7, 9, 12]
    again = {(r.topic, r.partition): tuple(r)[2:] for r in message_log.catch_up(log, stored).collect()}
    assert again == {("a", 0): (13, 13, 0), ("a", 1): (1, 1, 0), ("b", 0): (8, 8, 0)}


def test_stored_log_of_nothing(spark, tmp_path):
    empty = spark.createDataFrame([], message_log.LOG_SCHEMA)
    assert message_log.catch_up(empty, str(tmp_path / "stored")).collect() == []


def test_start_offsets_reach_the_scan(spark, sf0001):
    plan = message_log.from_offsets(tables.behavior_log(spark, sf0001), None, {("behavior-events", 2): 100})
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(offset,100)" in text.partition("PushedFilters")[2]


def test_start_offsets_for_kafka():
    assert message_log.kafka_offsets({("a", 1): None, ("a", 0): 5}) == '{"a": {"0": 5, "1": -2}}'


@pytest.mark.parametrize("summed_every,run", [(16, 100_000), (2, 3)])
def test_word_counts_run_on_over_files_and_restarts(spark, tmp_path, monkeypatch, summed_every, run):
    monkeypatch.setattr(word_counts, "SUMMED_EVERY", summed_every)
    monkeypatch.setattr(word_counts, "RUN", run)
    folder, work = tmp_path / "texts", str(tmp_path / "work")
    folder.mkdir()
    texts = ["The cat, the dog\n\nTHE end_1", "", "the the the the the the the", "é cat", "dog the"]
    seen = Counter()
    for i, text in enumerate(texts):
        (folder / f"{i}.txt").write_text(text, encoding="utf-8")
        seen.update(w for w in "".join(c if c.isascii() and (c.isalnum() or c == "_") else " " for c in text.lower()).split())
        run_available(word_counts.word_counts(text_files.stream_lines(spark, str(folder), "*.txt"), work))
        found = word_counts.written_counts(spark, work).groupBy("word").agg(F.sort_array(F.collect_list("running_count")).alias("c"))
        assert {r.word: r.c for r in found.collect()} == {w: list(range(1, n + 1)) for w, n in seen.items()}
