"""Items that share owners, such as products bought by the same customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import col

#: items of one owner that meet in one join key; larger baskets are divided into a grid of such cells
CELL_ITEMS = 256

#: pairs that one task counts before they are shuffled, which bounds its memory
TASK_PAIRS = 8_000_000


def shared_owners(df: DataFrame, owner: str, item: str, cell_items: int = CELL_ITEMS,
                  task_pairs: int = TASK_PAIRS) -> DataFrame:
    """``item_a``, ``item_b`` and ``shared``, the owners that have both, for every two items (a before b) with
    such an owner. Repeated rows count once; rows without an owner or item are left out.

    An owner of very many items would pair them all in one task. Its items are dealt to n groups, and the
    n² pairs of groups are join keys of their own, so that no key pairs more than about ``cell_items``²
    items. Pairs are counted within each task before they are shuffled; there are as many tasks as keep each
    at about ``task_pairs`` pairs, because few rows can make very many. ``df`` is read more than once, so
    store it first if it is costly to compute."""
    owned = df.select(col(owner).alias("owner"), col(item).alias("item")).dropna().distinct()
    pairs = owned.groupBy("owner").agg(F.count("*").cast("double").alias("n")).agg(F.sum(F.col("n") * F.col("n"))).first()[0]
    # with fewer tasks than the session's own number, the join would deal out its rows a second time
    tasks = max(int((pairs or 0) // task_pairs) + 1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    sizes = owned.groupBy("owner").agg(F.ceil(F.count("*") / cell_items).cast("int").alias("groups"))
    dealt = owned.join(sizes, "owner").withColumn("own", F.pmod(F.xxhash64("item"), F.col("groups")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("groups") - 1))
    left = dealt.select("owner", F.col("own").alias("i"), every.alias("j"), F.col("item").alias("item_a"))
    right = dealt.select("owner", every.alias("i"), F.col("own").alias("j"), F.col("item").alias("item_b"))
    left, right = (side.repartition(tasks, "owner", "i", "j") for side in (left, right))
    return (left.join(right.hint("merge"), ["owner", "i", "j"]).where("item_a < item_b")
            .groupBy("item_a", "item_b").agg(F.count("*").alias("shared")))


def lift(shared: Column, owners: Column, owners_a: Column, owners_b: Column) -> Column:
    """How many times more often two items share an owner than if owners chose them independently."""
    return shared.cast("double") * owners / (owners_a.cast("double") * owners_b)
