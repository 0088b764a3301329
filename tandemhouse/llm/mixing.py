"""Mixing sources to target weights with a multivariate-hypergeometric tree.

Each source's documents fall into blocks. A source's target says how many
words the mix takes from it; whole passes take every block once, a last
partial pass takes randomly ordered blocks until the target is met. That
gives each source an exact quota of blocks.

A splitting tree deals the quotas to the output shards: at each node the
blocks on hand are split in two equal halves, how many of each source go left
being a multivariate-hypergeometric draw. Every shard so gets the mix's
proportions, from blocks no other shard has. Rows are then shuffled within
their shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tandemhouse.sources.workspace import new_run_dir

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_PASSES = 2.0
BLOCKS = 512
LEVELS = 4
# Words of one shard that a task shuffles.
TASK_WORDS = 50_000_000
SPACES = " \t\n\x0b\x0c\r"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space."""
    inner = F.trim(text, F.lit(SPACES))
    words = F.size(F.split(inner, r"[ \t-\r]+"))
    return F.when(F.length(inner) > 0, words).otherwise(0).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...], share: float, most_passes: float
) -> DataFrame:
    """``source, source_size, target``: ``share`` of all words dealt by weight.

    No target exceeds ``most_passes`` times its source's size; what is over
    goes to the other sources by weight. Filling sources in the order in
    which they reach that limit gives the shares without repeated passes.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = Window.partitionBy(F.lit(0))
    number = F.row_number().over(whole.orderBy(F.asc_nulls_last("source")))
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(number - 1, len(weights)) + 1)
    limit = F.col("source_size") * F.lit(most_passes)
    by_fill = whole.orderBy("fill", F.asc_nulls_last("source"))
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_fill.rowsBetween(0, Window.unboundedFollowing)
    all_rows = by_fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.lit(share) * F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    return (
        totals.withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("fill", F.col("limit") / F.col("weight"))
        .withColumn("level", left / F.sum("weight").over(rest))
        .withColumn("open_level", F.first(F.when(F.col("level") < F.col("fill"), F.col("level")), True).over(all_rows))
        .select(
            "source",
            "source_size",
            F.least("limit", F.coalesce(F.col("open_level") * F.col("weight"), "limit")).alias("target"),
        )
    )


def _block(id_col: str, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.col(id_col).cast("string"), F.lit(seed)), F.lit(BLOCKS)).cast("int")


def drawn_blocks(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """``source, block, draw``: the blocks that the mix takes, once a pass."""
    known = F.col("s.source").eqNullSafe(F.col("t.source"))
    blocks = sizes.groupBy("source", "block").agg(F.sum("size").alias("words"))
    passes = (
        blocks.alias("s")
        .join(targets.alias("t"), known)
        .select("s.*", "source_size", "target", F.floor(F.col("target") / F.greatest("source_size", F.lit(1))).alias("full"))
    )
    order = Window.partitionBy("source").orderBy(F.xxhash64("block", F.lit(seed + 1)), "block")
    middle = F.sum("words").over(order) - F.col("words") / 2
    last = F.col("target") - F.col("full") * F.col("source_size")
    taken = F.col("full") + F.when(middle <= last, 1).otherwise(0)
    return (
        passes.withColumn("taken", taken.cast("int"))
        .where("taken > 0")
        .select("source", "block", F.explode(F.sequence(F.lit(1), F.col("taken"))).alias("draw"))
    )


def split_blocks(blocks: DataFrame, levels: int, seed: int) -> DataFrame:
    """Deal blocks to ``2 ** levels`` shards by the splitting tree.

    Sending a random half of a node's blocks left draws the numbers per
    source from the multivariate-hypergeometric distribution and picks the
    blocks at once.
    """
    dealt = blocks.withColumn("shard", F.lit(0))
    for level in range(levels):
        chance = F.xxhash64("source", "block", "draw", F.lit(seed + 2 + level))
        node = Window.partitionBy("shard")
        place = F.row_number().over(node.orderBy(chance, F.asc_nulls_last("source"), "block", "draw"))
        right = (place * 2 > F.count("*").over(node)).cast("int")
        dealt = dealt.withColumn("right", right).select(
            "source", "block", "draw", (F.col("shard") * 2 + F.col("right")).alias("shard")
        )
    return dealt


class Mix:
    """A planned mix: word counts, targets and the blocks of each shard."""

    def __init__(
        self,
        spark: SparkSession,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        source_col: str = "source",
        weights: tuple[float, ...] = WEIGHTS,
        share: float = SHARE,
        most_passes: float = MOST_PASSES,
        levels: int = LEVELS,
        seed: int = 17,
    ):
        """Plan a mix of ``docs``. Reruns give the same plan.

        Sources take ``weights`` in turn, in code-point order with null last,
        and null is a source of its own. Null and blank texts have no words;
        they come along with their block. Repeated rows share a block.
        """
        self.docs, self.id_col, self.source_col = docs, id_col, source_col
        self.levels, self.seed = levels, seed
        where = new_run_dir(spark, "mixing")
        docs.select(
            docs[id_col].alias("doc_id"),
            docs[source_col].cast("string").alias("source"),
            word_count(docs[text_col]).alias("size"),
            _block(id_col, seed).alias("block"),
        ).write.parquet(f"{where}/sizes")
        self.sizes = spark.read.parquet(f"{where}/sizes")
        source_targets(self.sizes, weights, share, most_passes).write.parquet(f"{where}/targets")
        self.targets = spark.read.parquet(f"{where}/targets")
        blocks = drawn_blocks(self.sizes, self.targets, seed)
        split_blocks(blocks, levels, seed).write.parquet(f"{where}/blocks")
        self.blocks = spark.read.parquet(f"{where}/blocks")

    def taken_words(self) -> DataFrame:
        """``doc_id, size, source_size, target, taken`` of every document."""
        draws = self.blocks.groupBy("source", "block").agg(F.count("*").alias("draws"))
        same_source = F.col("s.source").eqNullSafe(F.col("t.source"))
        same_block = F.col("s.source").eqNullSafe(F.col("b.source")) & (F.col("s.block") == F.col("b.block"))
        return (
            self.sizes.alias("s")
            .join(self.targets.alias("t"), same_source)
            .join(draws.alias("b"), same_block, "left")
            .select(
                "doc_id",
                "size",
                "source_size",
                "target",
                (F.col("size") * F.coalesce("draws", F.lit(0))).alias("taken"),
            )
        )

    def documents(self) -> DataFrame:
        """The mixed rows, in shuffled order within each shard, with the
        columns of the input; a row taken twice comes twice. A large shard is
        spread over several tasks, each of which holds a random part of it."""
        words = self.targets.agg(F.sum("target")).first()[0] or 0
        tasks = 1 + int(words / 2**self.levels / TASK_WORDS)
        names = self.docs.columns
        source = F.col(f"d.{self.source_col}").cast("string")
        block = F.pmod(F.xxhash64(F.col(f"d.{self.id_col}").cast("string"), F.lit(self.seed)), F.lit(BLOCKS))
        mixed = self.docs.alias("d").join(
            self.blocks.alias("b"),
            source.eqNullSafe(F.col("b.source")) & (block.cast("int") == F.col("b.block")),
        )
        order = F.xxhash64(F.col(f"d.{self.id_col}"), F.col("b.draw"), F.lit(self.seed))
        return (
            mixed.repartition(F.col("b.shard"), F.pmod(order, F.lit(tasks)))
            .sortWithinPartitions(F.col("b.shard"), order)
            .select(*[F.col(f"d.`{n}`") for n in names])
        )


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return Mix(spark, spark.read.parquet(f"{root}/documents.parquet")).taken_words()
