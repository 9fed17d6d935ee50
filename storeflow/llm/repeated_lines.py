"""Remove passages that other documents have already shown, line by line.

Windows of three consecutive lines overlap by two. A window that occurs
anywhere before, in order of document id and position, marks its three lines;
marked lines are removed together, so a repeated passage of any length goes as
a whole while its first occurrence stays. A paragraph written as one long line
is cut after its sentences, so that a passage inside it is found as well.

Everything runs as Spark expressions; only hashes are shuffled to find the
repeated windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.workspace import cut_lineage

WINDOW_LINES = 3
LINE_ENDS = ["\n", ". ", "! ", "? "]
LINE_ENDS_PATTERN = r"(?<=\n|[.!?] )"
MARK = "\x01"


def _lines(text: str) -> Column:
    """Lines with what ends them, so that joining them gives the text back."""
    marked = F.col(text)
    for end in LINE_ENDS:
        marked = F.replace(marked, F.lit(end), F.lit(end + MARK))
    # Plain replacement is much faster than a pattern, but needs a free character.
    return F.when(F.contains(text, F.lit(MARK)), F.split(text, LINE_ENDS_PATTERN)).otherwise(F.split(marked, MARK))


def _full_lines(lines: str) -> str:
    """SQL for the lines that are not blank, each with its place in the text."""
    return f"""filter(transform({lines}, (line, at) -> struct(at, trim('\\n\\r\\t ', line) as line)), x -> x.line <> '')"""


def _windows(lines: str) -> Column:
    """One hash for each run of three lines, blank ones aside."""
    return F.expr(f"""
        transform(array({_full_lines(lines)}), full -> transform(
            if(size(full) < {WINDOW_LINES}, array(), sequence(0, size(full) - {WINDOW_LINES})),
            i -> xxhash64(full[i].line, full[i + 1].line, full[i + 2].line)))[0]
        """)


def _without_windows(lines: str, windows: str) -> Column:
    """The remaining text, and the number of lines that the given windows cover."""
    return F.expr(f"""
        transform(array(struct({lines} as line, {_full_lines(lines)} as full)), x -> transform(
            array(array_distinct(flatten(transform({windows}, i -> sequence(x.full[i].at, x.full[i + 2].at))))),
            covered -> struct(
                array_join(transform(array_except(sequence(0, size(x.line) - 1), covered), at -> x.line[at]), '') as text,
                size(covered) as n)))[0][0]
        """)


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop lines that lie in a three-line window seen earlier in the corpus.

    Returns the rows of ``docs`` with all their columns; the text column has
    lost its repeated lines, and ``n_removed_lines`` counts them (a column of
    that name is replaced). A text of fewer than three lines has no window and
    stays as it is, as does a missing one. Rows that repeat both id and text
    count as one document and lose the same lines.

    The first place of each window is a grouped minimum, which combines before
    the shuffle, so that a window found in every document costs no task more
    than others do. A document loses those of its windows that are first nowhere.
    """
    # The last hash stands for the document itself: it is always first, and its
    # place is the number of windows.
    own = F.array(F.xxhash64("__row_id", "__row_text"))
    places = (
        docs.select(F.col(id_col).alias("__row_id"), F.xxhash64(text_col).alias("__row_text"), _lines(text_col).alias("lines"))
        .select("__row_id", "__row_text", F.posexplode(F.concat(_windows("lines"), own)).alias("at", "key")))
    first = places.groupBy("key").agg(F.min(F.struct("__row_id", "__row_text", "at")).alias("place"))
    repeated = cut_lineage(
        first.groupBy("place.__row_id", "place.__row_text").agg(F.collect_list("place.at").alias("kept"))
        .where(F.size("kept") <= F.array_max("kept"))
        .select("__row_id", "__row_text",
                F.array_except(F.sequence(F.lit(0), F.array_max("kept")), "kept").alias("__repeated")))

    named = docs.drop("n_removed_lines").withColumn("__text_hash", F.xxhash64(text_col))
    joined = named.join(
        repeated, named[id_col].eqNullSafe(repeated["__row_id"]) & (named["__text_hash"] == repeated["__row_text"]), "left")
    cut = joined.withColumn("__lines", F.when(F.col("__repeated").isNotNull(), _lines(text_col))).withColumn(
        "__cut", F.when(F.col("__repeated").isNotNull(), _without_windows("__lines", "__repeated")))
    return cut.select(
        *[F.coalesce("__cut.text", c).alias(c) if c == text_col else F.col(c)
          for c in docs.columns if c != "n_removed_lines"],
        F.coalesce("__cut.n", F.lit(0)).alias("n_removed_lines"))


def documents_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole ``documents`` table without repeated passages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs)
