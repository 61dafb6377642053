"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(``id``, ``component``) for every end of the links (a, b); a component is named by its smallest id.

    Each round gives a node the smallest name among its neighbours and then that name's own name,
    so long chains shorten fast. Every round is written, and the loop ends when no name changes.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    names = saved(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "components")
    while True:
        near = both.join(names, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near"))
        closer = names.join(near, F.col("id") == F.col("a")).select("id", "component", F.least("component", "near").alias("next"))
        up = names.select(F.col("id").alias("next"), F.col("component").alias("top"))
        moved = saved(closer.join(up, "next").select("id", "component", F.least("next", "top").alias("next")), "components")
        names = moved.select("id", F.col("next").alias("component"))
        if moved.where("next < component").isEmpty():
            return names
