"""Topic record shapes and the table filters on small inputs."""

from pyspark.sql import functions as F

from tidepool.operators.tables import even, select_tagged, tag_rows


def test_split_select_even(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 10)], "value int")
    tagged = tag_rows(df, {"even": even(F.col("value")), "odd": ~even(F.col("value"))})
    assert [r.value for r in select_tagged(tagged, "even").orderBy("value").collect()] == [2, 4, 6, 8]


def test_text_file_stream_counts_like_batch(spark, scratch):
    import os

    from tidepool.operators.words import line_words, word_counts
    from tidepool.sources.text import read_text_lines, stream_text_lines
    from tidepool.streaming.runner import batch_folder_writer, latest_by_key, start
    from tidepool.streaming.words import line_word_totals

    folder = os.path.join(scratch, "landed")
    os.makedirs(folder)
    # Made-up lines with doubled, leading and trailing spaces, a tab and a carriage return.
    chunks = [["hello hi", "hello you", ""], ["are i", " a  b ", "x\ty\r"], ["hello", "   "]]
    for i, chunk in enumerate(chunks):
        with open(os.path.join(folder, f"part-{i}.txt"), "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(chunk) + "\n")
    run = os.path.join(scratch, "run")
    writer = line_word_totals(stream_text_lines(spark, folder, 1)).writeStream.outputMode("update")
    start(writer.foreachBatch(batch_folder_writer(f"{run}/updates")), f"{run}/ckpt")
    streamed = {(r.word, r["count"]) for r in latest_by_key(spark, f"{run}/updates", "word string, count bigint", ["word"]).collect()}
    batch = {(r.word, r["count"]) for r in word_counts(line_words(read_text_lines(spark, folder))).collect()}
    assert streamed == batch
    assert ("hello", 3) in batch and ("", 3) in batch and ("y\r", 0) not in batch and ("x\ty\r", 1) in batch
