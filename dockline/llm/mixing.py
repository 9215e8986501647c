"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents form one shuffled stream of words, read again from its
start when the target asks for more than the source holds.  The schedule is a
row of slots.  Slot ``i`` takes the golden-ratio point ``frac(i / phi)``, and
the source whose share of the cumulative targets covers that point.  The
``k``-th slot of a source gets the ``k``-th block of its stream, and all blocks
of a source hold equally many words.  So every stretch of the schedule comes
close to the target weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockline.llm.running import HASH_PIECES, add_running_totals, hash_piece
from dockline.sources.tables import read_table
from dockline.workspace import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 1024
# The fractional part of the golden ratio, as a whole number of 2^-32.
GOLDEN_STEP = 2654435769
SLOTS_PER_PIECE = 1 << 16
SHARE_CELLS = 1 << 12
# Pieces that the documents of one size are cut into where a source is ordered by size.
SIZE_PIECES = 16


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words of each source: ``source``, ``source_size``, ``target``.

    ``sizes`` has one row per document with ``source`` and ``size``.  Sources in
    code-point order, null last, take the weights in turn and share all words.
    No target exceeds ``max_repeats`` times its source; the excess goes to the
    others by weight.  A source is full when its room per unit of weight is
    below the level that the others reach, so one pass in the order of that
    room finds the final level.
    """
    named = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*map(F.lit, weights))
    weighed = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", turn[(F.row_number().over(named) - 1) % len(weights)])
               .withColumn("room", F.col("source_size") * max_repeats)
               .withColumn("level", F.col("room") / F.col("weight")))
    by_level = Window.partitionBy(F.lit(0)).orderBy("level", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0))) / F.sum("weight").over(after)
    leveled = weighed.withColumn("share", share).withColumn("nth", F.row_number().over(by_level))
    final = F.min(F.when(F.col("level") >= F.col("share"), F.struct("nth", "share"))).over(everything)["share"]
    return leveled.select("source", "source_size",
                          F.least(F.col("room").cast("double"), F.col("weight") * final).alias("target"))


def slot_schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix: ``slot``, ``source``, ``turn`` (the source's how-manieth, from 0).

    The first slots open every source once, so that the smallest is served too.
    """
    spark = targets.sparkSession
    running = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    shares = (targets.where("target > 0")
              .select("source", (F.sum("target").over(running) / F.sum("target").over(Window.partitionBy(F.lit(0)))).alias("upto"),
                      F.row_number().over(running).alias("place"), F.count("*").over(Window.partitionBy(F.lit(0))).alias("sources"))
              .withColumn("from", F.lag("upto", 1, 0.0).over(Window.partitionBy(F.lit(0)).orderBy("place"))))
    words = targets.agg(F.sum("target")).first()[0] or 0
    point = F.pmod(F.col("id") % (1 << 32) * GOLDEN_STEP, F.lit(1 << 32)) / float(1 << 32)
    points = spark.range(int(words) // block_words + 1).select("id", point.alias("point"))
    last = F.col("place") == F.col("sources")
    # Points and shares meet in cells of the range from 0 to 1, so no point is compared with all sources.
    cell = F.least(F.floor(F.col("upto") * SHARE_CELLS), F.lit(SHARE_CELLS - 1))
    covered = shares.select("*", F.explode(F.sequence(F.floor(F.col("from") * SHARE_CELLS), F.when(last, SHARE_CELLS - 1).otherwise(cell))).alias("cell"))
    slots = (points.withColumn("cell", F.floor(F.col("point") * SHARE_CELLS)).join(covered, "cell")
             .where((F.col("point") >= F.col("from")) & ((F.col("point") < F.col("upto")) | last))
             .select((F.col("id") + F.col("sources")).alias("slot"), "source")
             .union(shares.select((F.col("place") - 1).cast("long"), "source")))
    slots = slots.select("*", F.floor(F.col("slot") / SLOTS_PER_PIECE).alias("piece"), F.lit(1).alias("one"))
    return add_running_totals(slots, ["source"], "piece", ["slot"], {"turn": "one"}).select("slot", "source", "turn")


def document_streams(documents: DataFrame, with_rows: bool = False) -> DataFrame:
    """Each document's place in the shuffled word stream of its source.

    Returns ``doc_id``, ``source``, ``size`` in words, ``piece`` (of the order),
    ``place`` (rank in the source) and ``start`` (words before it); with
    ``with_rows`` also the whole input row as a struct ``row``.
    """
    whole = [F.struct(*[documents[c] for c in documents.columns]).alias("row")] * with_rows
    rows = (documents.select("doc_id", "source", *whole, word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("content"))
            .select("*", F.xxhash64("doc_id", "content").alias("order"), F.lit(1).alias("one"))
            .withColumn("piece", hash_piece("order")))
    return add_running_totals(rows, ["source"], "piece", ["order", "doc_id", "size"], {"place": "one", "start": "size"}).drop("one", "order", "content")


def source_blocks(targets: DataFrame, slots: DataFrame) -> DataFrame:
    """Words that a source gives in all and per slot: ``from_source``, ``source_size``, ``goal``, ``block``."""
    turns = slots.groupBy("source").agg(F.count("*").alias("turns")).withColumnRenamed("source", "from_source")
    return (targets.where("target > 0").join(turns, F.col("source").eqNullSafe(F.col("from_source")))
            .select("from_source", "source_size", F.round("target").cast("long").alias("goal"), "turns")
            .withColumn("block", F.ceil(F.greatest("goal", F.lit(1)) / F.col("turns"))).drop("turns"))


def mix_sources(streams: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as pieces of documents: ``slot``, ``source``, ``place``, ``pass``, ``first_word``, ``words``.

    Sorted by ``slot`` and position this is the training order.  Every source
    gives its target, rounded to a word.
    """
    slots = slot_schedule(targets, block_words)
    plan = source_blocks(targets, slots)
    passes = F.explode(F.expr("sequence(0L, (goal - 1) div source_size)")).alias("pass")
    read = (streams.where("size > 0").join(F.broadcast(plan.where("goal > 0").withColumnRenamed("source_size", "words_of")),
                                              F.col("source").eqNullSafe(F.col("from_source")))
            .withColumnRenamed("words_of", "source_size").select("source", "place", "size", "goal", "block", "start", "source_size", passes)
            .withColumn("from", F.col("start") + F.col("pass") * F.col("source_size"))
            .withColumn("to", F.least(F.col("from") + F.col("size"), "goal")).where("from < to")
            .select("source", "place", "pass", "from", "to", "block",
                    F.explode(F.expr("sequence(from div block, (to - 1) div block)")).alias("turn")))
    cut = read.select("source", "place", "pass", "turn",
                      (F.greatest("from", F.col("turn") * F.col("block")) - F.col("from")).alias("first_word"),
                      (F.least("to", (F.col("turn") + 1) * F.col("block")) - F.greatest("from", F.col("turn") * F.col("block"))).alias("words"))
    served = slots.toDF("slot", "of", "nth")
    return (cut.join(served, F.col("source").eqNullSafe(F.col("of")) & (F.col("turn") == F.col("nth")))
            .select("slot", "source", "place", "pass", "first_word", "words"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """How much of every document the mix takes.

    Returns one row per input row: ``doc_id``, ``size`` (words), ``source_size``,
    ``target`` (of its source), ``taken`` (words, repeats counted) and
    ``first_slot`` (where the schedule first takes it, null if never).  Null
    and wordless texts have size 0 and are never taken.  A null source is a
    source like any other, the last one.  Other columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    streams = document_streams(documents).checkpoint()
    targets = source_targets(streams).checkpoint()
    taken = (mix_sources(streams, targets).groupBy("source", "place").agg(F.sum("words").alias("words"), F.min("slot").alias("first_slot"))
             .toDF("taken_source", "taken_place", "words", "first_slot"))
    known = streams.join(F.broadcast(targets.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of")))
    return (known.join(taken, F.col("source").eqNullSafe(F.col("taken_source")) & (F.col("place") == F.col("taken_place")), "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("words", F.lit(0)).cast("long").alias("taken"), "first_slot"))


def whole_documents(streams: DataFrame, targets: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mix in whole documents: ``source``, ``place`` and ``from``, one row per copy.

    ``from`` counts the words that the source gives before the copy.  A source
    is read in full as often as its target allows.  The next readings give the
    documents that fit into the words still wanted: first in the order of the
    stream, passing over those that are too long, and at last the shortest ones.
    So a source stays short of its target by less than any document that came
    fewer than ``max_repeats`` times.  One whose target is below its shortest
    document gives that document.
    """
    shortest = streams.where("size > 0").groupBy("source").agg(F.min("size").alias("shortest")).withColumnRenamed("source", "of")
    plan = (targets.where("target > 0").join(shortest, F.col("source").eqNullSafe(F.col("of")))
            .select("of", "source_size", F.greatest(F.round("target").cast("long"), "shortest").alias("goal"))
            .select("of", "source_size", F.expr("goal div source_size").alias("passes"), F.expr("goal % source_size").alias("wanted")))
    read = streams.where("size > 0").join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of")))
    copies = (read.where("passes > 0").select("source", "place", "start", "source_size", F.explode(F.expr("sequence(0L, passes - 1)")).alias("pass"))
              .select("source", "place", (F.col("pass") * F.col("source_size") + F.col("start")).alias("from")))
    left = (read.where((F.col("passes") < max_repeats) & (F.col("size") <= F.col("wanted")))
            .select("source", "piece", "place", "size", "wanted", (F.col("passes") * F.col("source_size")).alias("given"),
                    F.explode(F.sequence("passes", F.lit(max_repeats - 1).cast("long"))).alias("pass")))
    by_stream = F.col("pass") * HASH_PIECES + F.col("piece")
    by_size = F.col("size") * SIZE_PIECES + F.floor(F.col("piece") * SIZE_PIECES / HASH_PIECES)
    for part, order in ((by_stream, ["pass", "place"]), (by_stream, ["pass", "place"]), (by_size, ["size", "place", "pass"])):
        fitting = left.where("size <= wanted").withColumn("part", part)
        ranked = add_running_totals(fitting, ["source"], "part", order, {"before": "size"}).drop("part").checkpoint()
        fits = F.col("before") + F.col("size") <= F.col("wanted")
        copies = copies.union(ranked.where(fits).select("source", "place", F.col("given") + F.col("before")))
        got = ranked.where(fits).groupBy("source").agg(F.sum("size").alias("got")).withColumnRenamed("source", "of")
        left = (ranked.where(~fits).join(F.broadcast(got), F.col("source").eqNullSafe(F.col("of")))
                .select("source", "piece", "place", "size", "pass", (F.col("wanted") - F.col("got")).alias("wanted"), (F.col("given") + F.col("got")).alias("given")))
    return copies


def mix_documents(documents: DataFrame) -> DataFrame:
    """The mix as whole documents, with all their columns, in training order.

    Each source gives its target as closely as whole documents allow, see
    ``whole_documents``.  A document stands at the slot that takes its first
    word, so every stretch of the result comes close to the target weights.
    """
    checkpoint_root(documents.sparkSession)
    streams = document_streams(documents).checkpoint()
    targets = source_targets(streams).checkpoint()
    slots = slot_schedule(targets)
    copies = (whole_documents(streams, targets).toDF("taken_source", "taken_place", "from")
              .join(F.broadcast(source_blocks(targets, slots)), F.col("taken_source").eqNullSafe(F.col("from_source")))
              .select("taken_source", "taken_place", "from", F.expr("from div block").alias("nth"))
              .join(slots.toDF("slot", "of", "turn"), F.col("taken_source").eqNullSafe(F.col("of")) & (F.col("nth") == F.col("turn")))
              .select("taken_source", "taken_place", "from", "slot").checkpoint())
    rows = document_streams(documents, with_rows=True)
    return (rows.join(copies, F.col("source").eqNullSafe(F.col("taken_source")) & (F.col("place") == F.col("taken_place")))
            .orderBy("slot", "from").select("row.*"))


def mixed_source_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents of a folder of tables."""
    return mixed_documents(read_table(spark, tables_dir, "documents"))
