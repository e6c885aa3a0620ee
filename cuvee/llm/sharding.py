"""Placement of documents on shards by a weighted hash tree."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Shard:
    """A shard with its place in the tree; it takes rows in proportion to its weight."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def regular_tree(shards: int, per_rack: int = 4, racks: int = 2) -> list[Shard]:
    """Equal shards 0 to ``shards - 1``, filled rack by rack and region by region."""
    return [Shard(n, f"region-{n // (per_rack * racks)}", f"rack-{n // per_rack}") for n in range(shards)]


def with_new_region(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """One more shard in a region of its own: it takes rows from everywhere, and no
    row moves between the others. (In an old rack it would raise the weight of that
    rack too, and rows drawn to the rack would spread over all of its shards.)"""
    number = max((s.number for s in tree), default=-1) + 1
    return [*tree, Shard(number, f"region-of-{number}", f"rack-of-{number}", weight)]


def _drawn(key: Column, level: str, weights: dict[str, float]) -> Column:
    """The child with the largest draw ``ln(u) / weight``, u being a hash of key and child.

    A child's draw depends on nothing but the key, its name and its weight. So when a
    weight rises, rows only move to that child, and when it falls, only away from it."""
    children = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(float(w)).alias("weight")) for n, w in weights.items()])

    def draw(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(level), child["name"], key), 11)
        uniform = (bits.cast("double") + 0.5) / float(1 << 53)
        return F.struct((F.log(uniform) / child["weight"]).alias("draw"), child["name"].alias("name"))

    return F.array_max(F.transform(children, draw))["name"]


def shard_of(key: Column, tree: Sequence[Shard]) -> Column:
    """The shard number of a key: a region is drawn, then a rack in it, then a shard.

    Null keys are a key like any other. Shards of weight 0 take nothing."""
    live = [s for s in tree if s.weight > 0]
    if not live:
        raise ValueError("no shard has a weight above 0")
    key = F.coalesce(key.cast("string"), F.lit("\0null"))
    regions: dict[str, dict[str, dict[str, float]]] = {}
    for s in live:
        regions.setdefault(s.region, {}).setdefault(s.rack, {})[str(s.number)] = s.weight
    total = lambda racks: sum(sum(shards.values()) for shards in racks.values())
    region = _drawn(key, "region", {r: total(racks) for r, racks in regions.items()})

    def choose(options: dict[str, Column], name: Column) -> Column:
        column = None
        for value, then in options.items():
            column = F.when(name == value, then) if column is None else column.when(name == value, then)
        return column

    rack = {r: _drawn(key, f"rack of {r}", {k: sum(s.values()) for k, s in racks.items()}) for r, racks in regions.items()}
    shard = {
        r: choose({k: _drawn(key, f"shard of {r}/{k}", s) for k, s in racks.items()}, rack[r])
        for r, racks in regions.items()
    }
    return choose(shard, region).cast("int")


def with_slots(rows: DataFrame, shard: str, buckets: int = 256) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in a column ``slot``.

    Rows are dealt into buckets by a hash of their contents, numbered inside each
    bucket and moved up by the rows of the buckets before it, so no task sees a whole
    shard. Rows equal in every column are counted first and written out last: any
    number of them costs one row in the shuffles."""
    columns = rows.columns
    counted = rows.groupBy(*columns).agg(F.count("*").alias("_n"))
    counted = counted.withColumn("_bucket", F.pmod(F.xxhash64(*columns), F.lit(buckets)))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        counted.groupBy(F.col(shard).alias("_shard"), F.col("_bucket").alias("_at"))
        .agg(F.sum("_n").alias("_size"))
        .withColumn("_start", F.coalesce(F.sum("_size").over(before.partitionBy("_shard").orderBy("_at")), F.lit(0)))
    )
    inside = F.coalesce(F.sum("_n").over(before.partitionBy(shard, "_bucket").orderBy(*columns)), F.lit(0))
    return (
        counted.withColumn("_inside", inside)
        .join(starts, (F.col(shard) == F.col("_shard")) & (F.col("_bucket") == F.col("_at")))
        .select(*columns, F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1)).alias("_k"), "_start", "_inside")
        .select(*columns, (F.col("_start") + F.col("_inside") + F.col("_k")).alias("slot"))
    )


def place_documents(documents: DataFrame, tree: Sequence[Shard], grown: Sequence[Shard]) -> DataFrame:
    """Shard, slot in the shard, size and checksum of each document, and its shard in
    the ``grown`` tree.

    Size is the text's UTF-8 bytes plus 8 for the id; a null text has no bytes. Rows
    with a repeated or null id share a shard and have slots of their own. An empty
    table gives an empty result; further columns are ignored."""
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    placed = documents.select(
        "doc_id",
        (F.length(text).cast("long") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), grown).alias("grown_shard"),
    )
    return with_slots(placed, "shard").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
