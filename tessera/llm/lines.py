"""Remove passages that repeat across documents, line by line.

A line ends at a line break, full stop or comma, so a passage
pasted into the middle of a paragraph is still made of whole lines.
Three consecutive lines form a window, or more where lines are short. Of each window that occurs more than
once in the corpus, the first occurrence stays and the lines that later ones
cover are removed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.scratch import Scratch
from tessera.session import read_table

WINDOW = 3
FEW = 8
ENDS = (".", ",", "\n")
# Stands behind each end of a line until the split; a text that has it itself is split by the pattern.
MARK = "\x1e"
AFTER_END = r"(?<=[.,\n])"


def _lines(text: Column) -> Column:
    """The lines of a text; joined without a separator they are the text again."""
    text = F.coalesce(text, F.lit(""))
    marked = text
    for end in ENDS:
        marked = F.replace(marked, F.lit(end), F.lit(end + MARK))
    return F.when(F.contains(text, F.lit(MARK)), F.split(text, AFTER_END)).otherwise(F.split(marked, MARK))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out a single time."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _line_figures(docs: DataFrame) -> DataFrame:
    """doc_id, mark of the text, and for each of its lines a hash without outer spaces, its length, and its leading spaces."""

    def figures(line: Column) -> Column:
        bare = F.ltrim(line)
        return F.struct(F.xxhash64(bare).alias("hash"), F.length(line).alias("n"), (F.length(line) - F.length(bare)).alias("lead"))

    return docs.select("doc_id", F.xxhash64("text").alias("mark"), F.transform(_lines(F.rtrim("text")), figures).alias("lines"))


def _three_lines(figures: DataFrame, least_chars: int) -> DataFrame:
    """Windows of three lines with at least ``least_chars`` characters: hash, doc_id, mark, first line, size in lines."""
    rows = F.arrays_zip(F.col("lines").alias("a"), F.slice("lines", 2, F.size("lines")).alias("b"), F.slice("lines", 3, F.size("lines")).alias("c"))
    each = figures.select("doc_id", "mark", F.size("lines").alias("lines"), F.posexplode(rows).alias("line", "w")).select("*", "w.*").drop("w")
    whole = (F.col("c").isNotNull() | ((F.col("line") == 0) & (F.col("lines") < WINDOW)))
    chars = F.col("a.n") - F.col("a.lead") + F.coalesce("b.n", F.lit(0)) + F.coalesce("c.n", F.lit(0))
    hashed = F.xxhash64("a.hash", "b.hash", "b.lead", "c.hash", "c.lead")
    return each.where(whole & (chars >= least_chars)).select(hashed.alias("hash"), "doc_id", "mark", "line", F.least(F.lit(WINDOW), F.col("lines")).alias("size"))


def _more_lines(figures: DataFrame, least_chars: int) -> DataFrame:
    """Windows of more lines, where three are shorter than ``least_chars``: columns as for three lines.

    Shorter texts repeat by chance, so a window takes in as many more lines as
    it needs: from each line on those behind it, and up to each line those
    before it. This way all lines of a repeated passage are in windows that
    lie inside the passage, however short the lines are.
    """

    def line(i: Column) -> Column:
        return F.get("lines", i)

    def window(i: Column, size: Column) -> Column:
        return F.struct(F.xxhash64(line(i)["hash"], F.slice("lines", i + 2, size - 1)).alias("hash"), i.cast("int").alias("line"), size.cast("int").alias("size"))

    def needed(lines: Callable[[int], Column], first_lead: Column | None) -> Column:
        """How many of ``lines`` make ``least_chars``, and their characters; null if all are too few.

        Spaces before the first line of a window don't count. It is the first
        one taken, with ``first_lead`` spaces, or else the last one taken.
        """
        start = F.struct(F.lit(0).alias("size"), (F.lit(0) if first_lead is None else -first_lead).alias("sum"), F.lit(0).alias("chars"))

        def take(state: Column, x: Column) -> Column:
            total = state["sum"] + x["n"]
            more = F.struct((state["size"] + 1).alias("size"), total.alias("sum"), (total - (x["lead"] if first_lead is None else 0)).alias("chars"))
            return F.when(state["chars"] >= least_chars, state).otherwise(more)

        def among(number: int) -> Column:
            return F.aggregate(lines(number), start, take, lambda s: F.when(s["chars"] >= least_chars, s))

        # Few lines are nearly always enough.
        return _once(among(FEW), lambda found: F.coalesce(found, among(least_chars)))

    def from_line(i: Column) -> Column:
        return _once(needed(lambda number: F.slice("lines", i + 1, number), line(i)["lead"]), lambda w: F.when(w.isNotNull(), window(i, w["size"])))

    def up_to_line(i: Column) -> Column:
        def before(number: int) -> Column:
            begin = F.greatest(i + 1 - number, F.lit(0))
            return F.reverse(F.slice("lines", begin + 1, i + 1 - begin))

        # One that is too short without its last line is also the window from its first line on.
        longer = _once(needed(before, None), lambda w: F.when(w["chars"] - line(i)["n"] >= least_chars, window(i + 1 - w["size"], w["size"])))
        return F.when((i >= WINDOW) & (line(i)["n"] > 0), longer)

    def short(i: Column) -> Column:
        return line(i)["n"] - line(i)["lead"] + line(i + 1)["n"] + line(i + 2)["n"] < least_chars

    places = F.filter(F.sequence(F.lit(0), F.size("lines") - WINDOW), short)
    found = F.array_compact(F.flatten(F.transform(places, lambda i: F.array(from_line(i), up_to_line(i + WINDOW - 1)))))
    return figures.where(F.size("lines") > WINDOW).select("doc_id", "mark", F.explode(found).alias("w")).select("w.hash", "doc_id", "mark", "w.line", "w.size")


def repeated_lines(docs: DataFrame, least_chars: int = 60) -> DataFrame:
    """Lines to remove: one row per document that loses any, with doc_id, mark and the numbers of its lines.

    The first occurrence is the one with the smallest doc_id (null comes
    first), then text hash and position. Rows equal in doc_id and text count
    as one document and lose the same lines. A text of fewer than three
    lines forms one window.
    """
    scratch = Scratch(docs.sparkSession, "lines")
    # Texts are split once; what follows works on a few numbers for each line.
    figures = scratch.save(_line_figures(docs))
    windows = _three_lines(figures, least_chars).unionAll(scratch.save(_more_lines(figures, least_chars)))
    # Counting needs the hash alone, and is summed up before the shuffle, so a
    # window found in a third of all documents is one row from each task.
    again = windows.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    # Saved, so that Spark may split a window with very many occurrences over tasks.
    found = scratch.save(windows.join(again, "hash").select("hash", F.struct("doc_id", "mark", "line", "size").alias("at")))
    first = found.groupBy("hash").agg(F.min("at").alias("first"))
    later = found.join(first, "hash").where("at <> first").select("at.*")
    covered = F.flatten(F.collect_set(F.sequence("line", F.col("line") + F.col("size") - 1)))
    return later.groupBy("doc_id", "mark").agg(F.array_distinct(covered).alias("cut_lines"))


def _without_repeats(docs: DataFrame, least_chars: int) -> DataFrame:
    """All columns of each row as the struct ``own``, with its ``cleaned`` text and the number of lines ``removed``."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("mark"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("own")).alias("d")
    cuts = repeated_lines(docs, least_chars).alias("r")
    joined = rows.join(cuts, F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")) & (F.col("d.mark") == F.col("r.mark")), "left")

    def left(lines: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("cut_lines"))
        return F.struct(F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "").alias("cleaned"), F.size("cut_lines").alias("removed"))

    whole = F.struct(F.col("own.text").alias("cleaned"), F.lit(0).alias("removed"))
    # A generator's result is worked out once, however often later steps use it.
    result = F.when(F.col("cut_lines").isNull(), whole).otherwise(_once(_lines(F.col("own.text")), left))
    return joined.select("own", F.inline(F.array(result)))


def remove_repeated_lines(docs: DataFrame, least_chars: int = 60) -> DataFrame:
    """``docs`` with the later occurrences of repeated windows cut out of ``text``; ``lines_removed`` tells how many lines went.

    All other columns and rows stay. A null text stays null.
    """
    kept = [(F.col("cleaned") if c == "text" else F.col(f"own.`{c}`")).alias(c) for c in docs.columns if c != "lines_removed"]
    return _without_repeats(docs, least_chars).select(*kept, F.col("removed").alias("lines_removed"))


def without_repeated_lines(docs: DataFrame, least_chars: int = 60) -> DataFrame:
    """``docs`` with repeated windows cut out of ``text``, and without the rows that lose all their text. All columns stay."""
    left = _without_repeats(docs, least_chars).where((F.col("removed") == 0) | (F.trim("cleaned") != ""))
    return left.select(*[(F.col("cleaned") if c == "text" else F.col(f"own.`{c}`")).alias(c) for c in docs.columns])


def documents_without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document of a tables folder with its cleaned text: doc_id, text, lines_removed."""
    return remove_repeated_lines(read_table(spark, base, "documents", ["doc_id", "text"]))
