"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.sources import storage


def components(links: DataFrame) -> DataFrame:
    """Component of every linked number: id, component (the smallest id in it).

    ``links`` holds pairs (a, b) in any order; repeated pairs, both directions and links of an
    id to itself are allowed, null ends are not. In each round every id points to its smallest
    neighbour, pointers are followed a few steps, and links shrink to those between the ids
    reached, until none is left; a round at least halves the ids that are still linked. Each
    round is stored, so that the plan does not grow and lost executors cost one round at most.
    """
    tidy = lambda pairs: storage.stash(pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    links = tidy(links)
    found = None
    while True:
        both = links.union(links.select("b", "a"))
        pointers = storage.stash(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")).withColumnRenamed("a", "id"), "pointers")
        steps = pointers
        for _ in range(2):
            onward = steps.select(F.col("id").alias("to"), F.col("to").alias("next"))
            steps = storage.stash(steps.join(onward, "to").select("id", F.col("next").alias("to")), "pointers")
        if found is None:
            found = steps.withColumnRenamed("to", "component")
        else:
            onward = steps.select(F.col("id").alias("component"), "to")
            found = found.join(onward, "component", "left").select("id", F.coalesce("to", "component").alias("component"))
        found = storage.stash(found, "components")
        ends = lambda side: steps.select(F.col("id").alias(side), F.col("to").alias(f"{side}_to"))
        links = tidy(links.join(ends("a"), "a").join(ends("b"), "b").select(F.col("a_to").alias("a"), F.col("b_to").alias("b")))
        if links.isEmpty():
            return found
