"""Find test phrases in training documents with a distributed positional inverted index.

The index holds the postings of words, (term, doc_id, pos), as a stored table: every part of the
corpus keeps the postings of its own documents, so building it moves no text. A phrase is looked
up from its rarest words. Each posting list is shifted by the word's place in the phrase, so
that all lists of an occurrence meet in one starting position; where the two shortest lists
meet, the document's own words decide. A phrase with a word that no document holds is given up
at once. Proximity works the same way: around each occurrence of the rarest word, the others
must lie close enough.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.sources import storage

#: ASCII characters that separate words, once A-Z are a-z; other characters are part of words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
#: Posting lists that are intersected before the document itself is looked at.
LISTS = 2


def words(text: str | Column) -> Column:
    """The words of a text in order, A-Z as a-z; none if it is null."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, SEPARATORS), "")


def term(word: str | Column) -> Column:
    """Number that stands for a word in the index."""
    return F.xxhash64(word)


def postings(docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """Postings of ``docs``: term, doc_id, pos (from 0). Stored.

    With ``terms`` (a column ``term``) only those are indexed. Null and empty texts have no
    postings, nor have rows without a doc_id; rows that repeat a doc_id add up.
    """
    found = docs.where("doc_id IS NOT NULL").select("doc_id", F.posexplode(words(F.col("text"))).alias("pos", "word"))
    found = found.select(term("word").alias("term"), "doc_id", "pos")
    return storage.stash(found if terms is None else found.join(terms.select("term"), "term", "left_semi"), "postings")


def windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """All runs of ``size`` successive words of every item: item_id, phrase (words joined by blanks).

    An item with fewer words is one run; an item without words has none.
    """
    own = items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    runs = own.select("item_id", F.explode(F.transform(starts, lambda s: F.slice("words", s, size))).alias("run"))
    return runs.select("item_id", F.array_join("run", " ").alias("phrase")).distinct()


def _places(phrases: DataFrame) -> DataFrame:
    """Words of phrases: phrase_id, place (from 0), term."""
    return phrases.select("phrase_id", F.posexplode(F.split("phrase", " ")).alias("place", "word")).select("phrase_id", "place", term("word").alias("term"))


def _rarest_first(places: DataFrame, index: DataFrame) -> DataFrame:
    """``places`` of the phrases whose words all occur, with each word's rank by rarity and the number of places."""
    counts = storage.stash(index.groupBy("term").agg(F.count("*").alias("n")), "term_counts")
    found = places.join(counts, "term", "left").groupBy("phrase_id").agg(F.sort_array(F.collect_list(F.struct("n", "place", "term"))).alias("by_rarity"))
    return found.where(F.col("by_rarity")[0]["n"].isNotNull()).select("phrase_id", F.size("by_rarity").alias("places"), F.posexplode("by_rarity").alias("rank", "of")).select("phrase_id", "places", "rank", "of.*")


def phrase_candidates(index: DataFrame, phrases: DataFrame, lists: int = LISTS) -> DataFrame:
    """Where the ``lists`` shortest posting lists of a phrase meet: phrase_id, doc_id, start.

    ``phrases`` holds phrase_id and phrase. Every occurrence is among the candidates; a phrase
    of at most ``lists`` words has no others.
    """
    used = storage.stash(_rarest_first(_places(phrases), index).where(F.col("rank") < lists), "rarest_terms")
    shifted = index.join(used, "term").withColumn("start", F.col("pos") - F.col("place")).where("start >= 0")
    met = F.bit_count(F.bit_or(F.expr("shiftleft(1L, rank)"))).alias("met")
    meeting = shifted.groupBy("phrase_id", "doc_id", "start").agg(met, F.least(F.first("places"), F.lit(lists)).alias("needed"))
    return meeting.where("met = needed").select("phrase_id", "doc_id", "start")


def exact_matches(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Words and phrase occurrences of every document: doc_id, n_words, hits (start, size, phrase_id). Stored.

    One row per row of ``docs``, in no order. A null or empty text has no words and no hits.
    """
    terms = storage.stash(_places(phrases).select("term").distinct(), "terms")
    sized = phrases.withColumn("size", F.size(F.split("phrase", " ")))
    found = phrase_candidates(postings(docs, terms), phrases).join(sized, "phrase_id")
    found = storage.stash(found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size", "phrase_id", "phrase")).alias("found")), "candidates")
    own = docs.select("doc_id", "text").join(found, "doc_id", "left").select("doc_id", words(F.col("text")).alias("words"), "found")
    stands = lambda hit: F.array_join(F.slice("words", hit["start"] + 1, hit["size"]), " ") == hit["phrase"]
    hits = F.transform(F.filter("found", stands), lambda hit: F.struct(hit["start"].alias("start"), hit["size"].alias("size"), hit["phrase_id"].alias("phrase_id")))
    return storage.stash(own.select("doc_id", F.size("words").cast("long").alias("n_words"), F.coalesce(hits, F.array()).alias("hits")), "matches")


def words_hit(hits: str = "hits") -> Column:
    """How many words lie in at least one of the occurrences ``hits``."""
    end = lambda hit: hit["start"] + hit["size"]
    add = lambda done, hit: F.struct(
        F.greatest(done["end"], end(hit)).alias("end"),
        (done["n"] + F.greatest(F.lit(0), end(hit) - F.greatest(done["end"], hit["start"]))).alias("n"),
    )
    return F.aggregate(F.sort_array(hits), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), add, lambda done: done["n"].cast("long"))


def benchmark_passages(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Which test items every document repeats: doc_id, n_words, n_hit, items (sorted ids as strings).

    An item counts if any run of ``size`` of its words occurs in the text (or all its words, if
    it has fewer); n_hit is the number of the document's words in such occurrences. Items
    without an id add to n_hit alone, items that repeat an id count once. One row per row of
    ``docs``; rows that repeat a doc_id share their items. Null texts have no words.
    """
    runs = storage.stash(windows(items, size), "windows")
    phrases = storage.stash(runs.select("phrase").distinct().withColumn("phrase_id", F.monotonically_increasing_id()), "phrases")
    found = exact_matches(docs, phrases)
    holders = storage.stash(runs.join(phrases, "phrase").where("item_id IS NOT NULL").select("phrase_id", "item_id"), "holders")
    seen = found.where(F.size("hits") > 0).select("doc_id", F.explode(F.array_distinct("hits.phrase_id")).alias("phrase_id"))
    own = seen.join(holders, "phrase_id").groupBy("doc_id").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    return found.select("doc_id", "n_words", words_hit().alias("n_hit")).join(own, "doc_id", "left").withColumn("items", F.coalesce("items", F.array().cast("array<string>")))


def proximity_matches(index: DataFrame, phrases: DataFrame, span: int) -> DataFrame:
    """Where all words of a phrase stand within ``span`` successive words, in any order: phrase_id, doc_id, pos.

    ``pos`` is an occurrence of the phrase's rarest word that lies in such a stretch. Words that
    a phrase repeats count once. Only postings near the rarest word are compared.
    """
    places = _places(phrases).groupBy("phrase_id", "term").agg(F.min("place").alias("place"))
    ranked = storage.stash(_rarest_first(places, index), "ranked_terms")
    block = lambda column: F.floor(F.col(column) / span)
    rarest = index.join(ranked.where("rank = 0").select("phrase_id", "places", "term"), "term").select("phrase_id", "places", "doc_id", F.col("pos").alias("at"))
    rarest = rarest.withColumn("block", F.explode(F.sequence(block("at") - 1, block("at") + 1)))
    others = index.join(ranked.where("rank > 0").select("phrase_id", "rank", "term"), "term").withColumn("block", block("pos")).select("phrase_id", "doc_id", "block", "rank", "pos")
    near = rarest.join(others, ["phrase_id", "doc_id", "block"], "left").where(F.col("pos").isNull() | (F.abs(F.col("pos") - F.col("at")) < span))
    around = near.groupBy("phrase_id", "doc_id", "at").agg(F.first("places").alias("places"), F.collect_set(F.when(F.col("pos").isNotNull(), F.struct("pos", "rank"))).alias("others"))
    inside = lambda start: F.filter("others", lambda o: (o["pos"] >= start) & (o["pos"] < start + span))
    whole = lambda start: F.size(F.array_distinct(F.transform(inside(start), lambda o: o["rank"]))) == F.col("places") - 1
    return around.where(F.exists(F.sequence(F.col("at") - span + 1, F.col("at")), whole)).select("phrase_id", "doc_id", F.col("at").alias("pos"))


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every text of ``documents`` that repeat a passage of ``benchmark``, and the items they come from."""
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    found = benchmark_passages(docs, items)
    digest = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest, (F.col("n_hit") > 0).alias("contaminated"))
