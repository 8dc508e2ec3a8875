"""Delete passages that stand earlier in the collection, by hashes of aligned lines.

A text is cut into lines, and at the ends of sentences. Every run of lines that
just reaches 30 words is a window, stored as hashes. A longer passage is covered
by its windows, and each of them stands whole in one earlier place if the passage
does. So a line is deleted exactly if it lies in 30 words of whole lines that
stand together, in this order, in one earlier place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Passages of 50 words are caught even if other text cuts into their first and last sentence.
MIN_WORDS = 30

# Two code points that Unicode reserves for use inside programs; they mark where a text is cut.
_MARK = "\ufdd0\ufdd1"


def _lines(text: Column) -> Column:
    """The lines of a text, cut after sentences too; joined they give the text again."""
    for end in ("\n", ". ", "! ", "? "):
        text = F.replace(text, F.lit(end), F.lit(end + _MARK))
    return F.split(text, _MARK)


def _bare(line: Column) -> Column:
    return F.btrim(F.lower(line), F.lit(" \t\r\n"))


def _words(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def _last_line(i: Column, min_words: int) -> Column:
    """The line with which the run that starts at line ``i`` reaches ``min_words`` words, or null."""
    def within(lines: int) -> Column:
        start = F.struct(F.lit(0).alias("words"), F.lit(-1).alias("steps"))
        return F.aggregate(
            F.slice("sizes", i + 1, F.lit(lines)), start,
            lambda s, n: F.when(s["words"] >= min_words, s).otherwise(F.struct((s["words"] + n).alias("words"), (s["steps"] + 1).alias("steps"))),
            lambda s: F.when(s["words"] >= min_words, i + s["steps"]))

    # Every line counts as a word at least. Most runs are short, so a few lines are tried first.
    return F.coalesce(within(4), within(min_words))


def _windows(docs: DataFrame, min_words: int) -> DataFrame:
    """Each window with its hashes: (fingerprint, context, doc_id, copy, first, last).

    From each line, one window runs to the line that completes ``min_words``
    words. Others end on the lines after it, up to the end of the next line's
    window, so that the last lines of a passage are covered too.
    """
    lines = docs.select("doc_id", "copy", F.transform(_lines(F.col("text")), _bare).alias("lines"))
    lines = lines.select("doc_id", "copy", F.transform("lines", lambda x: F.xxhash64(x)).alias("hashes"),
                         F.transform("lines", _words).alias("sizes"))
    lines = lines.select("doc_id", "copy", "hashes", F.filter(
        F.transform("sizes", lambda _, i: _last_line(i, min_words)), lambda e: e.isNotNull()).alias("ends"))
    spans = F.flatten(F.transform("ends", lambda e, i: F.transform(
        F.sequence(e, F.greatest(e, F.coalesce(F.get("ends", i + 1), F.size("hashes")) - 1)),
        lambda last: F.struct(i.alias("first"), last.alias("last"), F.slice("hashes", i + 1, last - i + 1).alias("run")))))
    return lines.select("doc_id", "copy", F.inline(spans)).select(
        F.xxhash64("run").alias("fingerprint"), F.hash("run").alias("context"), "doc_id", "copy", "first", "last")


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of lines that stand earlier: (doc_id, copy, runs), with runs as (first, last) in order.

    ``docs`` has doc_id, text and ``copy``, a hash of the text.
    """
    earliest = F.min(F.struct("doc_id", "copy", "first", "last")).over(Window.partitionBy("fingerprint", "context"))
    # Places that overlap in one text are no repeat; so one whole copy of a passage stays.
    later = _windows(docs, min_words).withColumn("earliest", earliest).where(
        "doc_id != earliest.doc_id OR copy != earliest.copy OR first > earliest.last").drop("earliest")
    document = Window.partitionBy("doc_id", "copy").orderBy("first", "last")
    before = F.max("last").over(document.rowsBetween(Window.unboundedPreceding, -1))
    apart = later.withColumn("apart", F.coalesce(F.col("first") > before + 1, F.lit(True)).cast("int"))
    runs = (apart.withColumn("run", F.sum("apart").over(document.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "copy", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")))
    return runs.groupBy("doc_id", "copy").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("runs"))


def delete_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Each document without the passages that came before: (doc_id, text, n_removed_words, removed).

    The order is that of doc_id (null first), then of the places in a text. A run
    of lines is deleted if it has at least ``min_words`` words and stands line by
    line earlier, in this or another document; upper and lower case count as equal.
    All other characters stay. ``removed`` lists the first and last line of each
    deleted stretch, which may join several such runs. A null text counts as empty.
    Different texts with one id, or without any, come in a fixed order. Rows that
    repeat both id and text count as one document and get the same result. Every
    row stays.
    """
    none = F.lit(-(1 << 63))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("copy", F.hash("text"))
    runs = repeated_runs(docs.withColumn("doc_id", F.coalesce("doc_id", none)), min_words)
    runs = runs.withColumnsRenamed({"doc_id": "run_id", "copy": "run_copy"})
    joined = docs.join(runs, (F.coalesce(docs.doc_id, none) == runs.run_id) & (docs["copy"] == runs.run_copy), "left")
    joined = joined.withColumn("lines", F.when(F.col("runs").isNotNull(), _lines(F.col("text"))))

    def words(run: Column) -> Column:
        lines = F.slice("lines", run["first"] + 1, run["last"] - run["first"] + 1)
        return F.aggregate(lines, F.lit(0).cast("long"), lambda n, line: n + _words(_bare(line)))

    sized = joined.withColumn("removed", F.transform("runs", lambda r: F.struct(
        r["first"].alias("first"), r["last"].alias("last"), words(r).alias("words"))))
    kept = F.filter("lines", lambda _, i: ~F.exists("removed", lambda r: i.between(r["first"], r["last"])))
    return sized.select(
        "doc_id", F.when(F.size("removed") > 0, F.array_join(kept, "")).otherwise(F.col("text")).alias("text"),
        F.coalesce(F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["words"]), F.lit(0)).alias("n_removed_words"),
        F.coalesce("removed", F.array().cast("array<struct<first: int, last: int, words: bigint>>")).alias("removed"))
