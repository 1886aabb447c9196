"""Connected components of an edge list, computed by hooking and pointer jumping.

Based on Liu and Tarjan, "Simple concurrent labeling algorithms for connected components" (2019).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from shelfcast.operators.lookups import Lookup, write_and_measure


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    ``edges`` must be materialized and have columns (node, root) with ``root < node``. The result has the
    same columns and omits the smallest node of each component. In each iteration, a node's smallest
    neighbor becomes its parent; the edge to the parent is redirected to the grandparent, and every other
    edge is redirected to the parents of its endpoints. Each iteration is written to shared storage.
    """
    while True:
        parent_lookup = Lookup.store(
            edges.groupBy("node").agg(F.min("root").alias("parent")), ["node"]
        )
        hooked_df = parent_lookup.attach(edges).selectExpr(
            "node AS child", "parent AS own_parent", "root AS node"
        )
        new_src = when(col("own_parent") == col("node"), col("child")).otherwise(
            col("own_parent")
        )
        new_dst = coalesce("parent", "node")
        updated_df = parent_lookup.attach(
            hooked_df, keys_from=edges.selectExpr("root AS node")
        ).filter(new_src != new_dst)
        updated_df = updated_df.groupBy(
            greatest(new_src, new_dst).alias("high"),
            least(new_src, new_dst).alias("low"),
        )
        updated_df = updated_df.agg(
            F.max((new_src != col("child")) | (new_dst != col("node"))).alias("moved")
        )
        materialized_df, sizes = write_and_measure(
            updated_df, {"moved": col("moved")}, []
        )
        edges = materialized_df.selectExpr("high AS node", "low AS root")
        if not sizes["moved"].rows:
            return edges
