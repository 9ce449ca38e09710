"""Mixing sources to target weights, with DataFrame operations only.

The words of a source form one long stream, cut into blocks of equal length.
The mix is a row of slots, dealt to output shards.  How many slots of a shard
go to which source is drawn at random; slots are then mapped to blocks through
a pseudorandom permutation of the source's block numbers, epoch by epoch, and
joined to the documents that lie in them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .shared import small_side, stored

BLOCK_WORDS = 256
# Documents whose positions in their source's stream one task adds up, about.
RUN_ROWS = 20_000
# Prime factors for the permutations; one that doesn't divide the number of
# blocks visits each block once.
PRIMES = (1_000_000_007, 998_244_353, 1_000_000_009, 1_000_000_021)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_repeats: int) -> DataFrame:
    """``(source, source_size, target)`` for ``sizes(source, source_size)``, one row per source.

    Sources take the weights in turn, by code point with null last, and share
    the total size by weight.  A target stops at ``most_repeats`` times its
    source's size; what it leaves goes to the others by weight, until none is
    above.

    The sources that stop are those with the least room per weight, so one
    pass in that order finds them: the first source that fits in its share of
    what is left ends the stopping.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    given = F.element_at(F.array(*map(F.lit, map(float, weights))),
                         (F.row_number().over(order) - 1) % len(weights) + 1)
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (sizes.withColumn("weight", given)
            .withColumn("room", (most_repeats * F.col("source_size")).cast("double"))
            .withColumn("total", F.sum("source_size").over(everything))
            .withColumn("share", (F.col("total") - F.coalesce(F.sum("room").over(before), F.lit(0.0)))
                        / F.sum("weight").over(after))
            .withColumn("fits", F.col("room") >= F.col("share") * F.col("weight"))
            .withColumn("final_share", F.min(F.when(F.col("fits"), F.struct(
                (F.col("room") / F.col("weight")).alias("r"), "share"))).over(everything)["share"])
            .select("source", "source_size",
                    F.least("room", F.coalesce(F.col("final_share") * F.col("weight"), "room")).alias("target")))


def _placed(docs: DataFrame) -> DataFrame:
    """Documents with ``start``, the number of words before them in their source's stream.

    Each source's documents are dealt to runs, so that a task adds up one run
    and only the runs' totals are added up by source.
    """
    runs = max(1, docs.count() // RUN_ROWS)
    in_run = docs.withColumn("run", F.pmod(F.xxhash64("row_id"), F.lit(runs)))
    totals = in_run.groupBy("source_key", "run").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source_key").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("source_key", "run", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    earlier = Window.partitionBy("source_key", "run").orderBy("row_id").rowsBetween(Window.unboundedPreceding, -1)
    return (in_run.withColumn("start", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
            .join(offsets, ["source_key", "run"])
            .withColumn("start", F.col("start") + F.col("offset")).drop("run", "offset"))


def _permuted(i: Column, blocks: Column, epoch: Column, seed: int) -> Column:
    """The ``i``-th block of an epoch, in an order that visits each of ``blocks`` once."""
    prime = F.coalesce(*[F.when(blocks % p != 0, F.lit(p)) for p in PRIMES])
    shift = F.pmod(F.xxhash64("source_key", epoch, F.lit(seed)), blocks)
    # the product outgrows a long once a source has some 9 billion blocks
    place = (i.cast("decimal(19,0)") * (prime % blocks).cast("decimal(19,0)")) % blocks.cast("decimal(19,0)")
    return (place.cast("long") + shift) % blocks


def drawn_blocks(targets: DataFrame, shards: int, seed: int) -> DataFrame:
    """``(source_key, slot, block, most_words, shard)``: a row for each slot of the mix.

    A source fills as many slots as its target needs, each in a shard drawn at
    random: so the sources' counts in the shards are multinomial, given that
    the whole mix meets the targets.  The last slot takes ``most_words`` of its
    block, those still needed.  An epoch visits the full blocks in its own order,
    then the short one at the end of the stream.
    """
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    wanted = F.round("target").cast("long")
    rest = wanted % F.col("source_size")
    slots = F.floor(wanted / F.col("source_size")) * blocks + F.ceil(rest / BLOCK_WORDS)
    # a slice of slots a row, so that one large source is drawn by many tasks
    slice_slots = 10_000
    sliced = targets.where("source_size > 0").select(
        "source_key", blocks.alias("blocks"), F.floor(F.col("source_size") / BLOCK_WORDS).alias("full"), rest.alias("rest"),
        slots.alias("slots")).where("slots > 0").select(
        "source_key", "blocks", "full", "rest", "slots",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / slice_slots))).alias("slice"))
    first = F.col("slice") * slice_slots
    slot = sliced.repartition("source_key", "slice").select(
        "source_key", "blocks", "full", "rest", "slots", F.explode(F.sequence(
            first, F.least(first + slice_slots, F.col("slots")) - 1)).alias("slot"))
    epoch, i = F.floor(F.col("slot") / F.col("blocks")), F.col("slot") % F.col("blocks")
    block = F.when(i < F.col("full"), _permuted(i, F.greatest("full", F.lit(1)), epoch, seed)).otherwise(F.col("full"))
    is_last = (F.col("slot") == F.col("slots") - 1) & (F.col("rest") > 0)
    return slot.select("source_key", "slot", block.alias("block"),
                       F.when(is_last, F.col("rest") - i * BLOCK_WORDS).otherwise(BLOCK_WORDS).alias("most_words"),
                       F.pmod(F.xxhash64("source_key", "slot", F.lit(seed)), F.lit(shards)).alias("shard"))


def _sizes_and_targets(docs: DataFrame, weights: tuple[float, ...],
                       most_repeats: int) -> tuple[DataFrame, DataFrame]:
    """The size of each row of ``docs``, and the target of each source."""
    # ``row_id`` tells rows apart that share a doc_id; exact repeats are one row here
    rows = stored(docs.select(
        "doc_id", "source", document_row_id().alias("row_id"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key")), "sizes")
    sizes = rows.groupBy("source", "source_key").agg(F.sum("size").alias("source_size"))
    return rows, stored(source_targets(sizes, weights, most_repeats).withColumn(
        "source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))), "targets")


def _dealt_parts(rows: DataFrame, targets: DataFrame, shards: int | None, seed: int) -> DataFrame:
    """The parts of documents in each slot's block, as ``sharded_mix`` returns them, with ``copies`` of the row."""
    drawn = stored(drawn_blocks(targets, shards or max(1, rows.count() // RUN_ROWS), seed), "mix-slots")
    # exact repeats stand next to each other in the stream as one long document
    distinct = rows.groupBy("source_key", "row_id").agg(F.sum("size").alias("size"), F.count("*").alias("copies"))
    placed = _placed(stored(distinct, "distinct-rows")).where("size > 0")
    end = F.col("start") + F.col("size")
    parts = placed.select("source_key", "row_id", "copies", "start", end.alias("end"), F.explode(F.sequence(
        F.floor(F.col("start") / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS))).alias("block"))
    first = F.greatest("start", F.col("block") * BLOCK_WORDS)
    return parts.join(drawn, ["source_key", "block"]).select(
        "shard", "source_key", "slot", "row_id", "copies", (first - F.col("start")).alias("first_word"),
        (F.least("end", F.col("block") * BLOCK_WORDS + F.col("most_words")) - first).alias("words")).where("words > 0")


def sharded_mix(docs: DataFrame, shards: int | None = None, weights: tuple[float, ...] = (5, 2, 1),
                most_repeats: int = 3, seed: int = 17) -> DataFrame:
    """The mix of ``mix_sources`` by output shard: which words of which document each slot holds.

    Returns ``shard``, ``source``, ``slot`` (its number within the source),
    ``row_id``, ``first_word`` (from 0) and ``words``, one row for each slot
    and document in its block.  Exact repeats of a row count as one document,
    their words end to end.  Without ``shards``, their number follows the rows.
    """
    rows, targets = _sizes_and_targets(docs, weights, most_repeats)
    return (_dealt_parts(rows, targets, shards, seed).join(small_side(targets.select("source_key", "source")), "source_key")
            .select("shard", "source", "slot", "row_id", "first_word", "words"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_repeats: int = 3,
                seed: int = 17) -> DataFrame:
    """How many words of each document a mix with the given source weights takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; a null source is a
    source of its own.  The size of a document is its number of runs of
    characters other than ASCII white space (0 for a null or empty text).  The
    mix is as large as all documents together; see ``source_targets`` for the
    shares.  Returns one row per input row: ``doc_id``, ``row_id``, ``source``,
    ``size``, ``source_size``, ``target`` (both of its source) and ``taken``,
    the words taken from it, repeats counted.

    No document is taken more than ``most_repeats`` times.  The result depends
    on the rows and the seed only; exact repeats of a row share what they get.
    """
    rows, targets = _sizes_and_targets(docs, weights, most_repeats)
    taken = (_dealt_parts(rows, targets, None, seed)
             .groupBy("row_id").agg(F.sum("words").alias("words"), F.first("copies").alias("copies"))
             .select("row_id", F.floor(F.col("words") / F.col("copies")).alias("taken")))
    return (rows.join(taken, "row_id", "left")
            .join(small_side(targets.select("source_key", "source_size", "target")), "source_key")
            .select("doc_id", "row_id", "source", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).alias("taken")))


def document_row_id() -> Column:
    return F.xxhash64("doc_id", "source", "text")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_repeats: int = 3,
                    seed: int = 17) -> DataFrame:
    """The mix of ``mix_sources`` in whole documents: rows of ``docs``, all columns, left out or repeated.

    A document of which the mix takes all words twice comes twice; for a part
    of its words it comes once more or not, with that part as the probability.
    Documents without words are in no mix.
    """
    part = (F.col("taken") % F.col("size")) / F.col("size")
    draw = F.pmod(F.xxhash64("row_id", F.lit(seed)), F.lit(1_000_000)) / 1_000_000
    times = stored(mix_sources(docs, weights, most_repeats, seed).where("size > 0").select(
        "row_id", (F.floor(F.col("taken") / F.col("size")) + (draw < part).cast("int")).alias("_times"))
        .where("_times > 0").distinct(), "mix-times")
    return (docs.withColumn("_row_id", document_row_id())
            .join(small_side(times.withColumnRenamed("row_id", "_row_id")), "_row_id")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_times"))))
            .select(docs.columns))
