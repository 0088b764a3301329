"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandemhouse.sources.workspace import new_run_dir


def component_roots(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node, root`` for every node that is not the least of its component.

    ``edges`` has two columns of one orderable type. Nodes are linked to ever
    smaller neighbours (alternating over larger and smaller neighbours) until
    each component is a star around its least node, which takes a number of
    passes logarithmic in its size. Each pass is written to the shared run
    folder, so a lost executor costs one pass at most. Nulls link nothing.
    """
    where = new_run_dir(spark, "components")
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    state, step = None, 0
    while True:
        links.distinct().write.parquet(f"{where}/{step}")
        links = spark.read.parquet(f"{where}/{step}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        state, step = now, step + 1
        both = links.union(links.select("low", "high")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("least"))
        links = (
            both.join(least, "node")
            .where("near > node")
            .select(F.col("near").alias("high"), F.least("node", "least").alias("low"))
            .distinct()
        )
        least = links.groupBy("high").agg(F.min("low").alias("least"))
        links = (
            links.join(least, "high")
            .select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
            .where("high != low")
        )
