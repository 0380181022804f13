"""Graphs of businesses: connected groups, and the standing that links give."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.sources.storage import written

#: Share of a business's standing that its links pass on.
PASSED_ON = 0.85
#: Rounds end once no standing changes by more than this share of itself. All later
#: changes together are then below 0.1%.
SETTLED = 1e-4


def connected_groups(edges: DataFrame) -> DataFrame:
    """(id, group_id) for every end of an edge (a, b): the lowest id that edges lead to.

    Each round takes the lowest label among the neighbours, and then that label's own
    label, so that long chains shorten by halves. Rounds are written down, which keeps
    plans short and survives lost executors.
    """
    # One pass gives both directions; a union would work out the edges twice.
    both = edges.where("a <> b").select(F.stack(F.lit(2), "a", "b", "b", "a").alias("a", "b"))
    both = written(both.distinct(), "edges")
    labels = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near"))
    labels = labels.select("id", F.least("id", "near").alias("group_id"), F.lit(True).alias("changed"))
    labels = written(labels, "labels")
    while not labels.where("changed").isEmpty():
        neighbours = labels.select(F.col("id").alias("b"), F.col("group_id").alias("near"))
        nearest = both.join(neighbours, "b").groupBy(F.col("a").alias("id")).agg(F.min("near").alias("near"))
        jump = labels.select(F.col("id").alias("near"), F.col("group_id").alias("far"))
        labels = written(
            labels.join(nearest, "id")
            .withColumn("near", F.least("group_id", "near"))
            .join(jump, "near")
            .select("id", F.col("far").alias("group_id"), (F.col("far") < F.col("group_id")).alias("changed")),
            "labels",
        )
    return labels.select("id", "group_id")


def related_business_standing(businesses: DataFrame) -> DataFrame:
    """(gmap_id, n_named_by, standing): where one ends up by following related businesses.

    The standings are those of a visitor who mostly follows a link of the current
    business at random, and else, or without links, starts again at any business. They
    add up to 1. Businesses that are only named by others take part.
    """
    listed = businesses.where("gmap_id IS NOT NULL")
    named = listed.select("gmap_id", F.explode("relative_results").alias("to")).where("to IS NOT NULL")
    everyone = listed.select("gmap_id").unionByName(named.select(F.col("to").alias("gmap_id"))).distinct()
    links = written(named.where("gmap_id <> to").distinct(), "links")
    leaving = links.groupBy("gmap_id").agg(F.count("*").alias("n_links"))
    naming = links.groupBy(F.col("to").alias("gmap_id")).agg(F.count("*").alias("n_named_by"))
    nodes = written(everyone.join(leaving, "gmap_id", "left").join(naming, "gmap_id", "left"), "businesses")
    total = nodes.count()
    standings = written(nodes.select("gmap_id", "n_links", F.lit(1 / max(total, 1)).alias("standing"), F.lit(1.0).alias("change")), "standings")
    while True:
        stuck, change = standings.agg(
            F.sum(F.when(F.col("n_links").isNull(), F.col("standing"))), F.max("change")
        ).first()
        if change is None or change <= SETTLED:
            break
        passed = (
            links.join(standings.where("n_links > 0"), "gmap_id")
            .groupBy(F.col("to").alias("gmap_id"))
            .agg(F.sum(F.col("standing") / F.col("n_links")).alias("passed"))
        )
        everywhere = (1 - PASSED_ON + PASSED_ON * (stuck or 0.0)) / total
        new = F.lit(everywhere) + PASSED_ON * F.coalesce("passed", F.lit(0.0))
        standings = written(
            standings.join(passed, "gmap_id", "left").select(
                "gmap_id", "n_links", new.alias("standing"), (F.abs(new - F.col("standing")) / new).alias("change")
            ),
            "standings",
        )
    return nodes.join(standings.select("gmap_id", "standing"), "gmap_id").select(
        "gmap_id", F.coalesce("n_named_by", F.lit(0)).alias("n_named_by"), "standing"
    )
