"""Connected components of a graph whose edges do not fit one machine."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.tables import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node id for every node of ``edges(a, b)``.

    Each pass maps every node to the neighbour that comes first in an order
    drawn anew for the pass, and then contracts the graph along that mapping.
    The number of nodes left falls by a constant share each time, also for long
    chains, and only grouped minima and joins are shuffled.  Returns ``id`` and
    ``component``; self-links and repeated links are allowed, nodes without a
    link to another node are absent.
    """
    links = staged(edges.where("a <> b").select("a", "b").distinct(), "links")
    members = None
    for turn in count():
        if links.isEmpty():
            break
        place = lambda c: F.struct(F.xxhash64(F.lit(turn), F.col(c)).alias("o"), F.col(c).alias("n"))
        both = links.union(links.select("b", "a"))
        step = staged(
            both.groupBy("a").agg(F.min(place("b")).alias("low"))
            .select(F.col("a").alias("node"), F.least(place("a"), F.col("low"))["n"].alias("target")),
            "contraction",
        )
        if members is None:
            members = step.select(F.col("node").alias("id"), F.col("target").alias("root"))
        else:
            members = staged(
                members.join(step, F.col("root") == F.col("node"), "left")
                .select("id", F.coalesce("target", "root").alias("root")),
                "members",
            )
        a, b = (step.select(F.col("node").alias(x), F.col("target").alias(f"to_{x}")) for x in "ab")
        links = staged(
            links.join(a, "a").join(b, "b").where("to_a <> to_b")
            .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(),
            "links",
        )
    if members is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    least = members.groupBy("root").agg(F.min("id").alias("component"))
    return members.join(least, "root").select("id", "component")
