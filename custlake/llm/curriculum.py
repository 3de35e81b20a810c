"""Mix sources of text to target weights that change in the course of training.

Each source has a schedule: its weight at each moment of training, as straight
lines between given points.  The area under it is the source's share of all
words.  A source's documents are laid end to end in a random order, again and
again if it is to give more words than it has.  A document comes up at the moment
when the source's cumulative demand, the area under the schedule so far, reaches
the words before it.  Sorting by that moment gives the order of training.

Nothing depends on the order or partitioning of the rows, so every run gives the
same mix.  Running totals are taken inside small buckets of a source and put
together from the totals of the buckets, so no task holds a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlake.llm.components import saved

WORD = r"[^ \t-\r]+"
# (moment of training from 0 to 1, weight) in order of time.
Schedule = Sequence[tuple[float, float]]
BEFORE = (Window.unboundedPreceding, -1)


def _areas(schedule: Schedule) -> list[float]:
    """The area under a schedule up to each of its points."""
    areas = [0.0]
    for (start, low), (end, high) in zip(schedule, schedule[1:]):
        areas.append(areas[-1] + (end - start) * (low + high) / 2)
    return areas


def moment(schedule: Schedule, share: Column) -> Column:
    """When a source has given ``share`` (0 to 1) of its words: the inverse of the area under its schedule."""
    areas = _areas(schedule)
    out = F.lit(float(schedule[-1][0]))
    for k in reversed(range(len(schedule) - 1)):
        (start, low), (end, high) = schedule[k : k + 2]
        slope = (high - low) / (end - start)
        missing = F.greatest(share * areas[-1] - areas[k], F.lit(0.0))
        root = F.sqrt(F.greatest(low * low + 2 * slope * missing, F.lit(0.0)))
        inside = F.least(start + F.coalesce(F.try_divide(2 * missing, low + root), F.lit(0.0)), F.lit(float(end)))
        out = F.when(share * areas[-1] < areas[k + 1], inside).otherwise(out)
    return out


def source_targets(sizes: DataFrame, schedules: Sequence[Schedule], most_repeats: int) -> DataFrame:
    """``sizes`` (source, source_size) with each source's ``kind`` of schedule and its ``target`` of words.

    Targets share the size of all sources by weight.  None exceeds
    ``most_repeats`` times its source; what is over goes to the others by weight.
    There is one row per source, so one task can order them.
    """
    weights = F.array(*[F.lit(float(_areas(s)[-1])) for s in schedules])
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    named = sizes.withColumn("kind", F.pmod(F.row_number().over(by_name) - 1, F.lit(len(schedules))).cast("int"))
    weighed = named.withColumn("weight", weights[F.col("kind")]).withColumn("cap", most_repeats * F.col("source_size"))
    # From the source that is full first: words for each unit of weight, if just those before it are full.
    fullest = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    earlier = lambda column: F.coalesce(F.sum(column).over(fullest.rowsBetween(*BEFORE)), F.lit(0))
    level = (F.sum("source_size").over(everything) - earlier("cap")) / (F.sum("weight").over(everything) - earlier("weight"))
    # The level at which words run out is the highest of these.
    levelled = weighed.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return levelled.select("source", "source_size", "kind", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")).alias("target"))


def _with_words_before(sized: DataFrame) -> DataFrame:
    """Add ``before``: the words of the same source that precede a row in the order of ``place``, a random number."""
    bits = lambda shift: F.shiftrightunsigned("place", shift).bitwiseAND(127).cast("int")
    rows = sized.withColumn("coarse", bits(57)).withColumn("fine", bits(50))
    key = ["number", "coarse", "fine"]
    fine = rows.groupBy(*key).agg(F.sum("size").alias("words"))
    coarse = fine.groupBy("number", "coarse").agg(F.sum("words").alias("words"))
    total = lambda column, window: F.coalesce(F.sum(column).over(window.rowsBetween(*BEFORE)), F.lit(0))
    coarse = coarse.select("number", "coarse", total("words", Window.partitionBy("number").orderBy("coarse")).alias("far"))
    fine = fine.withColumn("near", total("words", Window.partitionBy("number", "coarse").orderBy("fine"))).drop("words")
    bucket = Window.partitionBy(*key).orderBy("place", "doc_id", "size")
    own = rows.withColumn("own", total("size", bucket))
    joined = own.join(fine.join(coarse, ["number", "coarse"]), key)
    return joined.withColumn("before", F.col("far") + F.col("near") + F.col("own")).drop("coarse", "fine", "far", "near", "own")


def mix_sources(docs: DataFrame, schedules: Sequence[Schedule], most_repeats: int = 3, seed: int = 0) -> DataFrame:
    """What a training run takes of each document, and when; one row per row of ``docs``, in order of first use.

    ``docs`` has doc_id, text and source; other columns are ignored.  Sources in
    order of name, those without a name last, take the schedules in turn.  The
    mix has as many words as the documents.

    ``size`` counts the document's words (runs without ASCII white space),
    ``source_size`` those of its source, ``target`` those wanted of the source,
    and ``taken`` those that the mix takes of the document.  ``uses`` lists each
    use: its ``position`` from 0 to 1 in the course of training, and its
    ``words``.  A source's last document is cut where its target is reached.

    A missing or empty text has no words and is never used.  Rows with a
    repeated or missing doc_id are documents of their own.  An empty table gives
    no rows.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    place = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = saved(docs.select("doc_id", "source", size.alias("size"), place.alias("place")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = saved(source_targets(sizes, schedules, most_repeats).withColumn("number", F.monotonically_increasing_id()))
    known = sources.withColumnRenamed("source", "name")
    rows = _with_words_before(sized.join(known, F.col("source").eqNullSafe(F.col("name"))).drop("name"))

    def use(repeat: Column) -> Column:
        start = repeat * F.col("source_size") + F.col("before")
        words = F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - start))
        share = F.coalesce(F.try_divide(start.cast("double"), F.col("target")), F.lit(0.0))
        position = F.lit(None).cast("double")
        for kind, schedule in enumerate(schedules):
            position = F.when(F.col("kind") == kind, moment(schedule, share)).otherwise(position)
        return F.struct(position.alias("position"), words.alias("words"))

    uses = F.filter(F.array(*[use(F.lit(k)) for k in range(most_repeats)]), lambda u: u["words"] > 0)
    taken = F.aggregate("uses", F.lit(0).cast("long"), lambda total, u: total + u["words"])
    mixed = rows.withColumn("uses", uses).withColumn("taken", taken)
    first = F.get("uses", F.lit(0))["position"]
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "uses").orderBy(first.asc_nulls_last(), "doc_id")


def training_order(mixed: DataFrame) -> DataFrame:
    """One row per use of a document (doc_id, position, words), in the order of training."""
    return mixed.select("doc_id", F.inline("uses")).orderBy("position", "doc_id")
