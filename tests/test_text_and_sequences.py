from eventide.sources import sequences, text_files


def test_read_lines_numbers_lines_exactly_across_splits(spark, tmp_path):
    folder = tmp_path / "docs"
    folder.mkdir()
    want = []
    for d in range(3):
        # Made-up text lines for the test, with empty and space-only lines.
        lines = [f"doc {d} line {i} " + "x" * (i % 37) if i % 11 else ("" if i % 2 else "   ")
                 for i in range(1, 2001)]
        (folder / f"d{d}.txt").write_text("\n".join(lines) + "\n")
        want += [(f"d{d}.txt", i, s) for i, s in enumerate(lines, start=1)]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")   # many splits per file
    try:
        df = text_files.read_lines(spark, str(folder))
        got = sorted((r.doc_path.rsplit("/", 1)[-1], r.line_no, r.line) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == sorted(want)


def test_stream_lines_reads_each_new_file(spark, tmp_path):
    from eventide.streaming import batches
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.txt").write_text("one\ntwo\n")
    (folder / "skip.tmp").write_text("never\n")
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    stream = text_files.stream_lines(spark, str(folder), pattern="*.txt")

    def run():
        batches.run_available(stream.writeStream.foreachBatch(lambda df, i: batches.write_batch(df, out, i))
                              .option("checkpointLocation", cp))
        return sorted(r.line for r in batches.read_batches(spark, out, stream.schema).collect())

    assert run() == ["one", "two"]
    (folder / "b.txt").write_text("three\n")
    assert run() == ["one", "three", "two"]


def test_integer_range_is_inclusive(spark):
    assert [r.value for r in sequences.integer_range(spark, 3, 7, partitions=3).orderBy("value").collect()] \
        == [3, 4, 5, 6, 7]


def test_counter_stream_counts_from_one_without_gaps(spark, tmp_path):
    q = (sequences.counter_stream(spark, rows_per_batch=5).writeStream.format("memory")
         .queryName("counter_values").option("checkpointLocation", str(tmp_path / "cp"))
         .trigger(processingTime="100 milliseconds").start())
    try:
        while q.lastProgress is None or q.lastProgress["batchId"] < 3:
            q.awaitTermination(0.2)
    finally:
        q.stop()
    values = sorted(r.value for r in spark.table("counter_values").collect())
    assert values[:15] == list(range(1, 16))
