"""Exact counts of items that share baskets, however large a basket is.

Baskets are measured first. Only those of bounded size are gathered in one row and paired there. The
larger ones stay spread out, and most of their pairs are ruled out without ever being formed.

A task counts the pairs that it forms, which far outnumber the rows that it reads. So the number of
tasks follows the measured number of pairs, and not the size of the input as it would by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import union_all
from tallyhouse.operators.skew import join_salted, look_up
from tallyhouse.session import compute_task_count
from tallyhouse.sources.scratch import materialize, materialize_with_metric

# A basket of up to this many rows is an ordinary one. A larger one is cut into tiles of this size.
TILE_SIZE = 512

_PAIR_COLUMNS = ["item_a", "item_b"]


def _tally(pairs: DataFrame, name: str = "together") -> DataFrame:
    return pairs.groupBy(*_PAIR_COLUMNS).agg(F.count("*").alias(name))


def _generate_small_basket_pairs(contents: DataFrame, pair_count: int) -> DataFrame:
    """Each item of an ordinary basket with each later one, and with itself to count its baskets."""
    spread = contents.repartition(
        compute_task_count(contents.sparkSession, pair_count), "basket"
    )
    baskets = spread.groupBy("basket").agg(
        F.sort_array(F.collect_set("item")).alias("items")
    )
    from_here_on = F.slice("items", F.col("place") + 1, F.size("items"))
    placed = baskets.select("items", F.posexplode("items").alias("place", "item_a"))
    return placed.select("item_a", F.explode(from_here_on).alias("item_b"))


def _generate_tiled_pairs(entries: DataFrame, tile_size: int) -> DataFrame:
    """The pairs within large baskets, formed tile by tile in different tasks."""
    entries, visits = materialize_with_metric(entries, F.zeroifnull(F.sum("tiles")))
    tasks = compute_task_count(entries.sparkSession, visits * tile_size / 2)
    tile = ["basket", "tiles", "tile"]
    in_every_tile = entries.withColumn("tile", F.explode(F.sequence(F.lit(1), "tiles")))
    in_own_tile = entries.withColumn("tile", F.pmod(F.xxhash64("item"), "tiles") + 1)
    return (
        in_every_tile.withColumnRenamed("item", "item_a")
        .repartition(tasks, *tile)
        .join(
            in_own_tile.withColumnRenamed("item", "item_b").repartition(tasks, *tile),
            tile,
        )
        .where(F.col("item_a") < F.col("item_b"))
        .select(*_PAIR_COLUMNS)
    )


def _count_pairs_with_large_baskets(
    pairs: DataFrame, entries: DataFrame, min_baskets: int, tile_size: int
) -> DataFrame:
    """Count the ``pairs`` of ordinary baskets together with those of the large baskets' ``entries``.

    This is prefix filtering. Each item sits out its ``min_baskets`` - 1 largest baskets. Two items
    that share ``min_baskets`` still meet in the smallest of these, and only for pairs that have met
    are the baskets looked up that either sat out. A giant basket is thus never paired up at all.
    """
    entries, entry_count = materialize_with_metric(entries, F.count("*"))
    by_item = entries.repartition(
        compute_task_count(entries.sparkSession, entry_count), "item"
    )
    largest_first = Window.partitionBy("item").orderBy(F.desc("tiles"), "basket")
    ranked = by_item.withColumn("rank", F.row_number().over(largest_first))
    sat_out = materialize(
        ranked.where(F.col("rank") < min_baskets).select("basket", "item")
    )
    playing = entries.join(sat_out, ["basket", "item"], "anti")
    with_itself = by_item.select("item", "item").toDF(*_PAIR_COLUMNS)
    met = materialize(
        _tally(
            union_all([pairs, _generate_tiled_pairs(playing, tile_size), with_itself])
        )
    )

    def missed(absent: str, other: str) -> DataFrame:
        candidates = met.where(F.col("item_a") < F.col("item_b")).select(*_PAIR_COLUMNS)
        partners = entries.select("basket", F.col("item").alias(other))
        suspected = join_salted(candidates, sat_out.toDF("basket", absent), [absent])
        return join_salted(suspected, partners, ["basket", other], "semi")

    overlooked = (
        missed("item_a", "item_b").unionByName(missed("item_b", "item_a")).distinct()
    )
    recounted = met.join(_tally(overlooked, "overlooked"), _PAIR_COLUMNS, "left")
    return recounted.select(
        *_PAIR_COLUMNS,
        (F.col("together") + F.zeroifnull("overlooked")).alias("together"),
    )


def find_frequent_pairs(
    contents: DataFrame, min_baskets: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """The pairs of items that share at least ``min_baskets`` baskets.

    ``contents`` has two columns, the basket and the item. The result has ``item_a`` < ``item_b``,
    the baskets that hold them ``together``, those that hold each (``baskets_a``, ``baskets_b``), and
    the ``lift``: how many times more often they meet than they would by chance.
    """
    contents = contents.toDF("basket", "item").dropna()
    size = F.count("*")
    sizes = contents.groupBy("basket").agg(
        F.ceil(size / tile_size).alias("tiles"),
        (size * (size + 1.0) / 2).alias("pairs"),
    )
    # One row for each large basket, and one for all ordinary baskets together.
    census = sizes.groupBy(
        F.when(F.col("tiles") > 1, F.col("basket")).alias("basket"), "tiles"
    ).agg(
        F.count("*").alias("count"),
        F.sum(F.when(F.col("tiles") == 1, F.col("pairs"))).alias("pairs"),
    )
    census, (baskets, pair_count) = materialize_with_metric(
        census,
        F.struct(
            *(F.zeroifnull(F.sum(name)).cast("bigint") for name in ("count", "pairs"))
        ),
    )
    large = census.where(F.col("tiles") > 1).select("basket", "tiles")
    if large.isEmpty():
        tally = _tally(_generate_small_basket_pairs(contents, pair_count))
    else:
        measured = look_up(contents, {"basket": large})
        pairs = _generate_small_basket_pairs(
            measured.where(F.isnull("tiles")), pair_count
        )
        entries = measured.dropna(subset="tiles").distinct()
        tally = _count_pairs_with_large_baskets(pairs, entries, min_baskets, tile_size)

    frequent = materialize(tally.where(F.col("together") >= min_baskets))
    supports = frequent.where(F.col("item_a") == F.col("item_b")).select(
        "item_a", "together"
    )
    by_chance = F.col("baskets_a").cast("double") * F.col("baskets_b")
    totals = {
        "item_a": supports.toDF("item_a", "baskets_a"),
        "item_b": supports.toDF("item_b", "baskets_b"),
    }
    return (
        look_up(frequent.where(F.col("item_a") < F.col("item_b")), totals)
        .select(*_PAIR_COLUMNS, "together", "baskets_a", "baskets_b")
        .withColumn("lift", F.col("together") * float(baskets) / by_chance)
    )
