"""Connected components of a graph that may be far larger than the driver."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, functions as F

from starforge.session import new_work_dir


def components(edges: DataFrame) -> DataFrame:
    """The component of every vertex in ``edges`` (``a``, ``b``: integers), as its smallest vertex.

    In each step every vertex points to its smallest neighbour, if that is smaller. The pointers are
    followed to their end by doubling their reach, so a chain of any length takes the logarithm of
    it, and a star one jump. The ends are the vertices of the next, much smaller graph. Returns
    ``vertex`` and ``component``. Loops and repeated edges are fine; vertices without edges are not
    in the result.
    """
    spark = edges.sparkSession
    root, step, named = new_work_dir(spark, "components"), 0, None

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}-{step}")
        return spark.read.parquet(f"{root}/{name}-{step}")

    def to_the_end(pointers: DataFrame) -> DataFrame:
        for jump in itertools.count():
            above = pointers.select(F.col("vertex").alias("component"), F.col("component").alias("above"))
            further = stored(pointers.select("vertex", "component").join(above, "component").select(
                "vertex", F.col("above").alias("component"), (F.col("above") < F.col("component")).alias("moved")), f"jump-{jump}")
            if further.where("moved").isEmpty():
                return further.drop("moved")
            pointers = further

    rest = stored(edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct(), "edges")
    while True:
        ends = rest.select(F.col("a").alias("vertex"), F.col("b").alias("other")).union(
            rest.select(F.col("b").alias("vertex"), F.col("a").alias("other")))
        names = to_the_end(stored(ends.groupBy("vertex").agg(F.min(F.least("vertex", "other")).alias("component")), "names"))
        if named is None:
            named = names
        else:
            later = names.select(F.col("vertex").alias("component"), F.col("component").alias("later"))
            named = stored(named.join(later, "component", "left").select(
                "vertex", F.coalesce("later", "component").alias("component")), "named")
        rest = (rest.join(names.select(F.col("vertex").alias("a"), F.col("component").alias("x")), "a")
                .join(names.select(F.col("vertex").alias("b"), F.col("component").alias("y")), "b")
                .where("x <> y").selectExpr("least(x, y) AS a", "greatest(x, y) AS b").distinct())
        step += 1
        rest = stored(rest, "edges")
        if rest.isEmpty():
            return named
