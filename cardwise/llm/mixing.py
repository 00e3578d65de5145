"""Mix sources to target weights by drawing fixed-length blocks of their words.

The documents of a source, in a fixed pseudorandom order, form one long stream of words that
is cut into blocks of ``BLOCK_WORDS``. A source's target says how many words the mix takes
from it: whole passes over its stream and a part of one more. Every block of every pass is a
slot. Slots are dealt to output shards at random, so that the number of slots that a shard
gets from each source is a multinomial draw whose totals meet the targets exactly. A
pseudorandom permutation of the source's block numbers, another one for each pass, says which
block a slot holds, and the blocks are joined by their numbers.

Everything is made of Spark's own functions. A source of any size is spread over
``STREAM_PARTS`` parts of its stream, so no task handles a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cardwise.sources import storage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_PASSES = 2.0
BLOCK_WORDS = 256
STREAM_PARTS = 512
SLOTS_AT_ONCE = 1 << 14
SHUFFLE_ROUNDS = 8
SEED = 20_250_101


def word_count(text: Column) -> Column:
    """Number of words: runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def permuted(index: Column, size: Column, key: Column, backwards: bool = False) -> Column:
    """Where a pseudorandom permutation of 0 .. size - 1 takes ``index``.

    Each round pairs every number x with (k - x) mod size and swaps the pair or not, as a
    hash of the pair decides; ``backwards`` applies the rounds in reverse, which undoes it.
    """
    rounds = [F.lit(r) for r in range(SHUFFLE_ROUNDS)]

    def step(x: Column, r: Column) -> Column:
        other = F.pmod(F.xxhash64(key, r, F.lit(SEED)) - x, size)
        swap = F.pmod(F.xxhash64(F.greatest(x, other), r, key), F.lit(2)) == 1
        return F.when(swap, other).otherwise(x)

    return F.aggregate(F.array(*(rounds[::-1] if backwards else rounds)), index.cast("long"), step)


def source_targets(sized: DataFrame) -> DataFrame:
    """Size and target of every source, from rows of (source, size).

    Sources by code point, null last, weigh ``WEIGHTS`` in turn. Together they give ``SHARE``
    times all words. No target exceeds ``MOST_PASSES`` times its source: those that would are
    cut to it, and the others share what is left by weight. The sources are put in order of
    how early they are cut, so one running sum finds the share of each. One row per source.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(W.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (rank % len(WEIGHTS) + 1).cast("int"))
    early = W.orderBy(F.col("limit") / F.col("weight"), "source_id")
    every = W.partitionBy()
    ranked = sources.select(rank.cast("int").alias("source_id"), "source", "source_size", weight.alias("weight")).withColumn(
        "limit", F.col("source_size") * MOST_PASSES
    )
    cut_before = F.coalesce(F.sum("limit").over(early.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(early.rowsBetween(W.currentRow, W.unboundedFollowing))
    share = (F.sum("source_size").over(every) * SHARE - cut_before) / weight_left
    shares = ranked.withColumn("share", share)
    #: The first source that its share does not fill settles the share of all that follow.
    settled = F.min(F.when(F.col("share") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "source_id", "share"))).over(every)
    return shares.select(
        "source_id",
        "source",
        "source_size",
        F.least("limit", F.coalesce(settled["share"] * F.col("weight"), F.col("limit"))).alias("target"),
    )


def _streams(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Every document with its first word's position in the stream of its source.

    Positions come from two running sums: over the documents of a part, and over the parts.
    """
    known = (
        sized.select("doc_id", "copy", "source", "size")
        .join(sources.withColumnRenamed("source", "known"), F.col("source").eqNullSafe(F.col("known")))
        .withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(STREAM_PARTS)).cast("int"))
    )
    parts = known.groupBy("source_id", "part").agg(F.sum("size").alias("part_size"))
    so_far = W.partitionBy("source_id").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    part_start = parts.select("source_id", "part", F.coalesce(F.sum("part_size").over(so_far), F.lit(0)).alias("part_start"))
    in_part = W.partitionBy("source_id", "part").orderBy("doc_id", "copy").rowsBetween(W.unboundedPreceding, -1)
    return known.withColumn("in_part", F.coalesce(F.sum("size").over(in_part), F.lit(0))).join(part_start, ["source_id", "part"]).select(
        "doc_id", "copy", "size", "source_id", "source_size", "target", (F.col("in_part") + F.col("part_start")).alias("start")
    )


def _slots(sources: DataFrame, block_words: int, shard_slots: int) -> DataFrame:
    """Every slot of the mix: its shard, the block that it holds and how many words it takes.

    Every slot falls to a random shard. The counts of a source over the shards are thus one
    multinomial draw, and those of a shard over the sources follow the targets.
    """
    shards = F.greatest(F.lit(1), F.ceil(F.sum("target").over(W.partitionBy()) / (block_words * shard_slots)))
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = (
        sources.withColumn("shards", shards)
        .where("source_size > 0")
        .withColumn("blocks", F.ceil(F.col("source_size") / block_words).cast("long"))
        .withColumn("short_by", F.col("blocks") * block_words - F.col("source_size"))
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(int(MOST_PASSES) - 1))))
        .withColumn("words", F.least(F.round("target").cast("long") - F.col("pass") * F.col("source_size"), F.col("source_size")))
        .where("words > 0")
        .withColumn("key", F.xxhash64("source_id", "pass"))
        .withColumn("short_slot", permuted(F.col("blocks") - 1, F.col("blocks"), F.col("key"), backwards=True))
        .withColumn("slots", F.least("blocks", F.ceil((F.col("words") + F.col("short_by")) / block_words).cast("long")))
        .withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(SLOTS_AT_ONCE).cast("long"))))
        .repartition(tasks, "source_id", "pass", "first")
    )
    taken_before = F.col("slot") * block_words - F.when(F.col("slot") > F.col("short_slot"), F.col("short_by")).otherwise(0)
    return (
        runs.withColumn("slot", F.explode(F.sequence("first", F.least(F.col("first") + SLOTS_AT_ONCE, F.col("slots")) - 1)))
        .select(
            F.pmod(F.xxhash64("key", "slot", F.lit(SEED)), F.col("shards")).alias("shard"),
            "source_id",
            "pass",
            "slot",
            permuted(F.col("slot"), F.col("blocks"), F.col("key")).alias("block"),
            F.least(F.lit(block_words), F.col("words") - taken_before).alias("take"),
        )
        .where("take > 0")
    )


def mix(sized: DataFrame, block_words: int = BLOCK_WORDS, shard_slots: int = 4096) -> DataFrame:
    """The pieces of documents that make up the mix, from ``sizes`` of the documents.

    Returns one row for every slot and document in its block: shard, pass, slot, doc_id, copy,
    size, source_id, source_size, target, from_word and n_words (the piece of the document;
    0 words where a slot takes only the beginning of its block). A block that no slot holds
    leaves rows with a null shard and no words, so every document appears. Reruns give the
    same pieces. ``sized`` is read several times, so it should be a stored table.
    """
    sources = source_targets(sized)
    last_word = F.col("start") + F.greatest("size", F.lit(1)) - 1
    pieces = _streams(sized, sources).withColumn(
        "block", F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor(last_word / block_words)))
    )
    block_start = F.col("block") * block_words
    skipped = F.greatest(F.col("start") - block_start, F.lit(0))
    from_word = F.greatest(block_start - F.col("start"), F.lit(0))
    n_words = F.least(F.col("size") - from_word, F.coalesce(F.col("take"), F.lit(0)) - skipped)
    #: Slots grow with the corpus, which their size before the explode hides: never broadcast them.
    slots = _slots(sources, block_words, shard_slots).hint("merge")
    return pieces.join(slots, ["source_id", "block"], "left").select(
        "shard", "pass", "slot", "doc_id", "copy", "size", "source_id", "source_size", "target",
        from_word.alias("from_word"), F.greatest(n_words, F.lit(0)).alias("n_words"),
    )


def _with_copy(docs: DataFrame) -> DataFrame:
    """Number the rows that share a doc_id, so that each counts as a document of its own."""
    same = W.partitionBy("doc_id").orderBy("source", "size")
    return docs.withColumn("copy", F.row_number().over(same))


def sizes(docs: DataFrame) -> DataFrame:
    """Word count of every document, stored: doc_id, copy (1 unless a doc_id repeats), source, size."""
    return storage.stash(_with_copy(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))), "sizes")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents: one row for every pass that takes words of a document.

    Columns are those of ``docs``. ``text`` holds the words taken, with the white space before
    each; a document taken whole keeps its text as it is. ``n_chars``, if there, is counted anew.
    """
    taken = (
        mix(sizes(docs))
        .where("n_words > 0")
        .groupBy("doc_id", "copy", "pass")
        .agg(F.sum("n_words").alias("n_words"), F.sort_array(F.collect_list(F.struct("from_word", "n_words"))).alias("pieces"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("copy", "n_words", "pieces")).alias("takes"))
        .withColumnRenamed("doc_id", "taken_id")
    )
    counted = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    drawn = (
        _with_copy(counted)
        .join(taken, F.col("doc_id") == F.col("taken_id"))
        .select("doc", "size", F.explode(F.filter("takes", lambda t: t["copy"] == F.col("copy"))).alias("take"))
    )
    words = F.split(F.col("doc.text"), r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    parts = F.transform("take.pieces", lambda p: F.array_join(F.slice(words, (p["from_word"] + 1).cast("int"), p["n_words"].cast("int")), ""))
    text = F.when(F.col("take.n_words") == F.col("size"), F.col("doc.text")).otherwise(F.array_join(parts, ""))
    changed = {"text": F.col("mixed"), "n_chars": F.length("mixed").cast("long")}
    return drawn.withColumn("mixed", text).select(*(changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def words_taken(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, with the size and target of its source.

    Returns doc_id, size, source_size, target and taken (repeats counted) per document.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return (
        mix(sizes(docs))
        .groupBy("doc_id", "copy", "size", "source_size", "target")
        .agg(F.sum("n_words").alias("taken"))
        .drop("copy")
    )
