"""Connected groups from links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.sources.storage import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: columns id and component.

    ``links`` has two columns, one id each; direction, repeats and links of an
    id to itself do not matter. Rounds of two steps replace links until every
    id is linked to its component alone: first each id hands its larger
    neighbours to the smallest one, then its smaller neighbours. The number of
    rounds grows with the logarithm of the longest chain. Every round is
    written to the shared checkpoint folder. Ids without a link to another id
    are not in the result.
    """
    first, second = links.columns
    edges = links.select(F.greatest(first, second).alias("u"), F.least(first, second).alias("v"))
    edges = cut_lineage(edges.where("u > v").distinct())
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == state or found[0] == 0:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        state = found
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        edges = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
        handed = edges.join(smallest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = cut_lineage(handed.union(smallest.select("u", "m")).distinct())
