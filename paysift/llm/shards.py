"""Shard placement by a weighted hash tree: region, then rack, then shard.

At each level every child draws an exponential number from a hash of the key and
the child's name, divided by the child's weight, and the least draw wins. So a
child gets its share by weight, and a change of weights moves keys only at the
levels above it. A new shard comes as a region of its own: the draws of the
other regions stay, and the only keys that move are those that the new shard wins.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Node:
    """A part of the tree: a shard if it has a number, else a group of ``children``."""

    name: str
    children: tuple[Node, ...] = field(default=())
    shard: int | None = None
    own_weight: float = 1.0

    @cached_property
    def weight(self) -> float:
        return sum(x.weight for x in self.children) if self.children else self.own_weight


def even_tree(shards: int, regions: int = 2, racks: int = 2) -> Node:
    """``shards`` shards of equal weight, as evenly as can be over regions and racks."""
    groups: dict[tuple[int, int], list[Node]] = {}
    for i in range(shards):
        place = i * regions * racks // shards
        groups.setdefault(divmod(place, racks), []).append(Node(f"shard{i}", shard=i))
    by_region: dict[int, list[Node]] = {}
    for (region, rack), leaves in groups.items():
        by_region.setdefault(region, []).append(Node(f"region{region}/rack{rack}", tuple(leaves)))
    return Node("root", tuple(Node(f"region{r}", tuple(x)) for r, x in by_region.items()))


def with_new_region(tree: Node, shard: int, weight: float = 1.0) -> Node:
    """The tree with one more shard, alone in a new region."""
    leaf = Node(f"shard{shard}", shard=shard, own_weight=weight)
    rack = Node(f"added{shard}/rack0", (leaf,))
    return Node(tree.name, (*tree.children, Node(f"added{shard}", (rack,))))


def _draw(key: Column, child: Node) -> Column:
    share = (F.shiftrightunsigned(F.xxhash64(key, F.lit(child.name)), 11) + F.lit(1)) / F.lit(float(2**53))
    return -F.log(share) / F.lit(float(child.weight))


def place(key: Column, tree: Node) -> Column:
    """The shard number of ``key``; null keys all go to one shard."""
    if not tree.children:
        return F.lit(tree.shard)
    if len(tree.children) == 1:
        return place(key, tree.children[0])
    draws = [F.struct(_draw(key, child).alias("draw"), F.lit(i).alias("child")) for i, child in enumerate(tree.children)]
    won = F.array_min(F.array(*draws))["child"]
    out = place(key, tree.children[-1])
    for i, child in reversed(list(enumerate(tree.children[:-1]))):
        out = F.when(won == i, place(key, child)).otherwise(out)
    return out
