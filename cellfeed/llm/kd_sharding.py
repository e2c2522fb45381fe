"""Sharding by a k-d tree over document metadata.

The tree starts with all documents and all shards. Each node cuts its documents in two along its
widest dimension, at the value that gives either side the weight of its share of the shards, until
a node is one shard. Shards are then near equal in weight, and each holds documents of similar
metadata.

The cut is a distributed weighted median: a histogram of the node's values narrows to the bin
that holds it, and the next histogram covers that bin alone. All nodes of a level share a pass,
and only histograms, of bounded size, reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellfeed.llm.common import number_rows, stored

#: Histogram rows of one pass, over all nodes of a level.
HISTOGRAM_ROWS = 16_384
#: Groups that one cut may set aside before it takes the nearest edge of a group.
MOST_ASIDE = 3


class Cut:
    """The search for one node's cut: documents below ``key`` in (value, group, row) order go left.

    A group that lies on the cut and weighs up to ``whole`` is set aside for one side as a whole, and the
    search starts again for the rest."""

    def __init__(self, node: int, shards: int, dimension: int, low: int, high: int, target: float, slack: float, whole: float) -> None:
        self.node, self.shards, self.dimension, self.target, self.slack, self.whole = node, shards, dimension, target, slack, whole
        self.bounds, self.aside = (low, high), {}
        self.key: tuple[int, int, int] | None = None
        self.restart()

    def restart(self) -> None:
        self.prefix: list[int] = []
        (self.low, self.high), self.below = self.bounds, 0.0

    def set_aside(self, group: int, weight: float) -> None:
        """Send ``group`` left while its weight fits there, else right."""
        self.aside[group] = weight <= self.target
        self.target -= weight if self.aside[group] else 0
        self.restart()

    def bin_width(self, bins: int) -> int:
        return -(-(self.high - self.low + 1) // bins)

    def narrow(self, weights: dict[int, float], bins: int) -> None:
        """Take the histogram of the present range: cut at an edge of the bin with the target if
        that is near enough, else look into the bin."""
        width, before = self.bin_width(bins), self.below
        if not weights:
            self.key = (self.low, -(1 << 62), -(1 << 62))
        for at in sorted(weights):
            after = before + weights[at]
            if after >= self.target or at == max(weights):
                start, end = self.low + at * width, self.low + (at + 1) * width
                group = width == 1 and len(self.prefix) == 1 and weights[at] <= self.whole
                off = min(self.target - before, after - self.target)
                if group and off > self.slack and len(self.aside) < MOST_ASIDE:
                    self.set_aside(start, weights[at])
                elif group or weights[at] <= self.slack or (width == 1 and len(self.prefix) == 2):
                    edge = start if self.target - before < after - self.target else end
                    self.key = tuple([*self.prefix, edge] + [-(1 << 62)] * (2 - len(self.prefix)))
                elif width == 1:
                    self.prefix.append(start)
                    self.low, self.high, self.below = 0, (1 << 32) - 1, before
                else:
                    self.low, self.high, self.below = start, end - 1, before
                return
            before = after


def kd_shards(docs: DataFrame, dimensions: dict[str, Column], weight: Column, group: Column, row: Column,
              shards: int | None = None, target_weight: int | None = None, slack: float = 0.02) -> DataFrame:
    """``docs``, written to shared storage, with a ``shard`` from 0 on.

    ``dimensions`` are integers that describe a document and ``weight`` is what a shard should hold
    equal amounts of; give the number of ``shards`` or the ``target_weight`` of each. ``group`` and
    ``row`` are integers below 2**32 that break ties: documents of one group, which have equal dimensions,
    share a shard unless they weigh more than a shard should. Null dimensions count as
    0. An input column ``shard`` is replaced, and ``_``-prefixed ones are reserved.
    """
    names = list(dimensions)
    rows = docs.drop("shard").withColumns({
        "_values": F.array(*[F.coalesce(c, F.lit(0)).cast("long") for c in dimensions.values()]),
        "_weight": F.coalesce(weight, F.lit(0)).cast("double"), "_group": group.cast("long"), "_row": row.cast("long"), "shard": F.lit(0)})
    rows = stored(rows, "shard-points")
    total = rows.agg(F.sum("_weight")).first()[0] or 0.0
    count = shards or max(1, math.ceil(total / target_weight))
    spans = [(F.min(F.get("_values", F.lit(k))), F.max(F.get("_values", F.lit(k)))) for k in range(len(names))]
    bounds = [c for pair in spans for c in pair]
    overall = rows.agg(*bounds).first()
    widths = [max(1, (overall[2 * k + 1] or 0) - (overall[2 * k] or 0)) for k in range(len(names))]
    placed, open_nodes = rows, {0: count}
    while open_nodes := {node: n for node, n in open_nodes.items() if n > 1}:
        inside = placed.join(F.broadcast(_table(placed, "_node", [(n,) for n in open_nodes])), F.col("shard") == F.col("_node"), "left_semi")
        cuts = []
        for r in inside.groupBy("shard").agg(F.sum("_weight").alias("w"), *bounds).collect():
            n = open_nodes[r["shard"]]
            k = max(range(len(names)), key=lambda d: (r[2 * d + 3] - r[2 * d + 2]) / widths[d])
            cuts.append(Cut(r["shard"], n, k, r[2 * k + 2], r[2 * k + 3], r["w"] * (n // 2) / n, slack * total / count, total / count))
        if not cuts:
            break
        _search(inside, cuts)
        table = _table(placed, "_node, _dimension, _k1, _k2, _k3, _left",
                       [(c.node, c.dimension, *c.key, c.shards // 2) for c in cuts])
        value = F.get("_values", F.col("_dimension").cast("int"))
        left = F.coalesce("_whole", F.struct(value, "_group", "_row") < F.struct("_k1", "_k2", "_k3"))
        placed = (_with_aside(placed, cuts).join(F.broadcast(table), F.col("shard") == F.col("_node"), "left")
                  .withColumn("shard", F.when(F.col("_node").isNull() | left, F.col("shard")).otherwise((F.col("shard") + F.col("_left")).cast("int")))
                  .drop("_node", "_dimension", "_k1", "_k2", "_k3", "_left", "_whole"))
        # Written out, so that plans stay small however deep the tree is.
        placed = stored(placed, "shard-level")
        open_nodes = {child: n for c in cuts for child, n in ((c.node, c.shards // 2), (c.node + c.shards // 2, c.shards - c.shards // 2))}
    return placed.drop("_values", "_weight", "_group", "_row")


def _table(df: DataFrame, columns: str, rows: list[tuple]) -> DataFrame:
    """A small table of integers, held in the plan itself."""
    values = ", ".join("(" + ", ".join(f"{int(x)}L" for x in row) + ")" for row in rows)
    return df.sparkSession.sql(f"SELECT * FROM VALUES {values} AS t({columns})")


def _with_aside(rows: DataFrame, cuts: list[Cut]) -> DataFrame:
    """``rows`` with ``_whole``: whether a group that was set aside goes left, null for all others."""
    aside = [(c.node, group, left) for c in cuts for group, left in c.aside.items()]
    if not aside:
        return rows.withColumn("_whole", F.lit(None).cast("boolean"))
    table = _table(rows, "_at, _named, _goes", aside)
    return (rows.join(F.broadcast(table), (F.col("shard") == F.col("_at")) & (F.col("_group") == F.col("_named")), "left")
            .withColumn("_whole", F.col("_goes") == 1).drop("_at", "_named", "_goes"))


def _search(inside: DataFrame, cuts: list[Cut]) -> None:
    """Narrow all ``cuts`` until each has its key."""
    while todo := [c for c in cuts if c.key is None]:
        bins = max(4, HISTOGRAM_ROWS // len(todo))
        at = _table(inside, "_node, _dimension, _depth, _p1, _p2, _low, _high, _width",
                    [(c.node, c.dimension, len(c.prefix), *(c.prefix + [0, 0])[:2], c.low, c.high, c.bin_width(bins)) for c in todo])
        value = F.get("_values", F.col("_dimension").cast("int"))
        joined = _with_aside(inside, todo).where("_whole is null").join(F.broadcast(at), F.col("shard") == F.col("_node"))
        key = F.when(F.col("_depth") == 0, value).when(F.col("_depth") == 1, F.col("_group")).otherwise(F.col("_row"))
        on_path = (((F.col("_depth") < 1) | (value == F.col("_p1"))) & ((F.col("_depth") < 2) | (F.col("_group") == F.col("_p2")))
                   & key.between(F.col("_low"), F.col("_high")))
        found: dict[int, dict[int, float]] = {c.node: {} for c in todo}
        for r in joined.where(on_path).groupBy("shard", ((key - F.col("_low")) / F.col("_width")).cast("long").alias("bin")).agg(F.sum("_weight").alias("w")).collect():
            found[r["shard"]][r["bin"]] = r["w"]
        for c in todo:
            c.narrow(found[c.node], bins)


def shard_documents(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents in ``shards`` shards of near equal bytes: the id column, ``size`` (UTF-8 bytes of the
    text and 16 more), ``text_crc32`` (null for a null text), ``shard`` and ``slot``, a gapless number
    in its shard.

    The metadata is the size, the bytes per character and the characters per word, which tell long
    from short documents and scripts and styles apart. Texts that are equal agree in all of them, so
    they share a shard unless they weigh more than it should. Null texts have size 16; rows may
    repeat; other columns are left out.
    """
    text = F.col(text_column)
    octets, letters = F.coalesce(F.octet_length(text), F.lit(0)), F.coalesce(F.length(text), F.lit(0))
    words = F.size(F.split(F.coalesce(text, F.lit("")), " "))
    crc = F.crc32(text.cast("binary"))
    narrow = docs.select(id_column, (octets + 16).cast("long").alias("size"), crc.alias("text_crc32"),
                         (100 * octets / F.greatest(letters, F.lit(1))).cast("long").alias("_script"), (100 * letters / words).cast("long").alias("_style"))
    placed = kd_shards(narrow, {"length": (1000 * F.log("size")).cast("long"), "script": F.col("_script"), "style": F.col("_style")},
                       F.col("size"), F.coalesce("text_crc32", F.lit(0)), F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")), shards)
    return number_rows(placed.drop("_script", "_style"), "shard", [id_column, "text_crc32"], "slot")
