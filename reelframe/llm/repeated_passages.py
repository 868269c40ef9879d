"""Removal of passages that repeat across documents, in DataFrame functions only.

A passage is a run of whole lines with ``PASSAGE_WORDS`` words or more.  Every
run that occurs again, in another document or further on in the same one, is
found whatever surrounds it:

1. Lines that occur once in all texts are in no repeated passage and drop out.
2. From each line left, the shortest passage that starts there and the shortest
   that ends there are taken.  Together they cover every longer passage, to its
   first and last line.
3. The occurrence of a passage in the smallest doc_id stays and all others go.
   One that overlaps the kept occurrence stays too.

Lines are compared by their SHA-256 digests, without white space at their end.
Blank lines have no words and belong to the line before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.llm.storage import saved
from reelframe.sources.tables import load

PASSAGE_WORDS = 50
DOC = ("doc_id", "text_hash")


def _split() -> F.Column:
    """The column ``text`` as an array of lines, each with the blank lines after it."""
    return F.split("text", r"\n(?=[^\S\n]*+\S)")


def _passages(lines: DataFrame) -> DataFrame:
    """The shortest passages that start or end at each of ``lines``: document, hash, first and last place."""
    run = Window.partitionBy(*DOC, "run").orderBy("place")
    lines = (lines.withColumn("run", F.col("place") - F.row_number().over(Window.partitionBy(*DOC).orderBy("place")))
             .withColumn("words_to", F.sum("words").over(run)).withColumn("words_from", F.col("words_to") - F.col("words")))
    ahead = Window.partitionBy(*DOC, "run").orderBy("words_from").rangeBetween(0, PASSAGE_WORDS - 1)
    back = Window.partitionBy(*DOC, "run").orderBy("words_to").rangeBetween(1 - PASSAGE_WORDS, 0)
    found = [F.struct(F.sum("words").over(w).alias("words"), F.collect_list("line").over(w).alias("lines"),
                      F.min("place").over(w).alias("start"), F.max("place").over(w).alias("end")) for w in (ahead, back)]
    return (lines.select(*DOC, F.array(*found).alias("both"))
            .select(*DOC, F.explode(F.array_distinct("both")).alias("p")).filter(F.col("p.words") >= PASSAGE_WORDS)
            .select(*DOC, F.sha2(F.array_join(F.transform("p.lines", F.hex), ""), 256).alias("passage"), "p.start", "p.end"))


def _merged(spans: DataFrame) -> DataFrame:
    """Each document's spans as a sorted array of spans that do not touch."""
    order = Window.partitionBy(*DOC).orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (spans.withColumn("new", F.when(F.col("start") <= before + 1, 0).otherwise(1))
            .withColumn("part", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*DOC, "part").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy(*DOC).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("gone")))


def _rest() -> F.Column:
    """The column ``lines`` without the spans ``gone``, as text; empty if only white space is left."""
    kept = F.arrays_zip(F.concat(F.array(F.lit(-1)), F.col("gone.end")).alias("after"),
                        F.concat(F.col("gone.start"), F.array(F.size("lines"))).alias("before"))
    pieces = F.transform(kept, lambda k: F.slice("lines", k["after"] + 2, k["before"] - k["after"] - 1))
    text = F.array_join(F.flatten(pieces), "\n")
    return F.when(F.rlike(text, F.lit(r"\S")), text).otherwise("")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and the column ``removed_lines``.

    ``docs`` needs ``doc_id`` and ``text``; other columns pass through.  A
    text that is all repeated becomes empty, a null text stays null.  Rows
    that repeat both id and text count as one document and stay alike.  A
    column that is already called ``removed_lines`` is replaced.
    """
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text", F.xxhash64("text").alias("text_hash"))
    lines = (rows.select(*DOC, F.posexplode(_split()).alias("place", "line"))
             .select(*DOC, "place", F.regexp_count("line", F.lit(r"\S+")).alias("words"),
                     F.unhex(F.sha2(F.rtrim("line", F.lit(" \t\r\n")), 256)).alias("line")).filter("words > 0"))
    repeated = lines.groupBy("line").agg(F.count("*").alias("n")).filter("n > 1").select("line")
    shared = lines.join(repeated, "line").repartition(*DOC).dropDuplicates([*DOC, "place"])
    passages = saved(_passages(shared), "passages")
    where = F.struct(F.col("doc_id").isNull().alias("no_id"), *DOC, "start", "end")
    first = passages.groupBy("passage").agg(F.min(where).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    same = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    extra = _merged(passages.join(first, "passage").filter(~same | (F.col("start") > F.col("first.end"))).select(*DOC, "start", "end"))
    extra = extra.select(F.col("doc_id").alias("at"), F.col("text_hash").alias("at_hash"), "gone")
    joined = rows.join(extra, rows.doc_id.eqNullSafe(extra["at"]) & (rows.text_hash == extra["at_hash"]), "left")
    joined = joined.withColumn("lines", F.when(F.col("gone").isNotNull(), _split())).withColumn("rest", _rest())
    joined = joined.withColumn("rest", F.when(F.col("gone").isNotNull(), F.col("rest")))
    text = F.coalesce("rest", "text")
    gone = F.when(F.col("rest").isNull(), 0).otherwise(_lines("text") - _lines("rest"))
    return joined.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "removed_lines"),
                         gone.alias("removed_lines"))


def _lines(column: str) -> F.Column:
    breaks = F.length(column) - F.length(F.replace(column, F.lit("\n"), F.lit("")))
    return F.when(F.col(column) == "", 0).otherwise(breaks + 1)


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text after the removal, and how many lines went."""
    return remove_repeated_passages(load(spark, folder, "documents")).select("doc_id", "text", "removed_lines")
