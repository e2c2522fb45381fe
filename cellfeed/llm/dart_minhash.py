"""Near-duplicate detection with DartMinHash signatures.

A text is a weighted set: its runs of five words, each weighted by how often it occurs. Darts are
thrown at the area that an element's weight spans, at places that only the element decides.
Each dart has a rank and a coordinate of the signature, and every coordinate keeps its earliest
dart. Texts share the dart of a coordinate with a probability equal to their weighted Jaccard
similarity, and the work is linear in the number of elements, not times the signature's length.

Signatures are cut into bands. Texts that agree in a band are first compared with two centre texts of that
bucket, so a bucket of n texts gives fewer than 2n candidates; the similarity of each candidate is
then computed from the texts, and the links that hold are joined to classes. Where a bucket still holds
several classes, all its texts of different classes are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellfeed.llm.common import CACHED_WORDS, append_columns, byte_texts, stored
from cellfeed.llm.fm_index import WORD
from cellfeed.operators.components import star_links

SHINGLE_WORDS = 5
#: Short bands: a pair at a similarity of 0.8 misses all of them once in 170 million times.
BANDS, ROWS = 36, 4
#: Texts of one block of a bucket, of which a task compares two at a time, and elements that it counts at once.
BLOCK_TEXTS, COUNTED_ELEMENTS = 256, 4096
#: Cumulative Poisson distribution with mean 1: darts in one unit of area.
POISSON = np.cumsum(np.exp(-1) / np.cumprod(np.concatenate([[1.0], np.arange(1, 16)])))


class WordHashes(dict):
    """64-bit hashes of words, forgotten and recomputed after ``most`` words."""

    def __init__(self, most: int = CACHED_WORDS) -> None:
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit integers, after which all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def elements(text: bytes, hashes: WordHashes) -> np.ndarray:
    """One hash for each unit of weight of a text: its shingles, sorted, where the n-th occurrence
    of a shingle is an element of its own. A text of fewer words than a shingle is one shingle."""
    words = WORD.findall(text.lower())
    if not words:
        return np.zeros(0, np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(values))
    shingles = np.full(len(values) - width + 1, width, np.uint64)
    for k in range(width):
        shingles = mixed(shingles + values[k:len(values) - width + 1 + k])
    shingles.sort()
    fresh = np.concatenate([[True], shingles[1:] != shingles[:-1]])
    starts = np.flatnonzero(fresh)
    occurrence = np.arange(len(shingles)) - np.repeat(starts, np.diff(np.append(starts, len(shingles))))
    return np.where(occurrence > 0, mixed(shingles + occurrence.astype(np.uint64)), shingles)


def signature(units: np.ndarray, size: int) -> np.ndarray:
    """The earliest dart of each of ``size`` coordinates, over elements of unit weight."""
    reach = size * (np.log(size) + 2) / len(units)
    while True:
        cells = np.arange(int(np.ceil(reach)), dtype=np.uint64)
        areas = mixed(units[:, None] + mixed(cells + np.uint64(1))[None, :])
        count = np.searchsorted(POISSON, (areas >> np.uint64(11)) * 2.0 ** -53, side="right")
        total = count.sum(1) if len(cells) == 1 else count.ravel()
        darts = np.repeat(areas.ravel(), total)
        number = np.arange(len(darts)) - np.repeat(np.cumsum(total) - total, total)
        darts = mixed(darts + (number + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        rank = np.repeat(np.broadcast_to(cells, areas.shape).ravel(), total) << np.uint64(44) | darts >> np.uint64(20)
        early = rank < np.uint64(reach * 2 ** 44)
        coordinate = ((darts[early] & np.uint64(0xFFFFF)) * np.uint64(size)) >> np.uint64(20)
        earliest = np.full(size, np.iinfo(np.uint64).max)
        np.minimum.at(earliest, coordinate.astype(np.int64), rank[early])
        if earliest.max() < np.iinfo(np.uint64).max:
            return earliest
        reach *= 2


def band_keys(text: bytes, hashes: WordHashes) -> list[int] | None:
    """One key for each band of a text's signature; none for a text without words."""
    units = elements(text, hashes)
    if not len(units):
        return None
    rows = signature(units, BANDS * ROWS).reshape(BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        key = mixed(key + rows[:, k])
    return key.view(np.int64)


def weighted_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Similarity of two texts by their elements."""
    both = len(np.intersect1d(a, b))
    return both / max(len(a) + len(b) - both, 1)


def common_elements(units: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the texts share, as a square table."""
    owner = np.repeat(np.arange(len(units)), [len(u) for u in units])
    _, place, count = np.unique(np.concatenate(units), return_inverse=True, return_counts=True)
    # Elements of a single text are in no intersection.
    column = np.where(count > 1, np.cumsum(count > 1) - 1, -1)[place]
    order = np.argsort(column, kind="stable")
    order = order[np.searchsorted(column[order], 0):]
    owner, column = owner[order], column[order]
    common = np.zeros((len(units), len(units)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COUNTED_ELEMENTS):
        part = slice(*np.searchsorted(column, [start, start + COUNTED_ELEMENTS]))
        has = np.zeros((len(units), COUNTED_ELEMENTS), np.float32)
        has[owner[part], column[part] - start] = 1
        common += has @ has.T
    return common.astype(np.float64)


def blocks_to_compare(members: DataFrame) -> DataFrame:
    """The texts of every two blocks in which texts of different classes meet: band, low, high, text_key, root.

    ``members`` has the texts of each bucket (``band``, ``text_key``, ``root``). A bucket's largest class has blocks of its own, which meet
    those of the other texts only: the copies of a large class are not compared with each other. Buckets of the same texts count once.
    """
    classes = members.groupBy("band", "root").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("text_key")).alias("texts"))
    mixed = (classes.groupBy("band").agg(F.max(F.struct("n", "root")).alias("largest"), F.sum("n").alias("n"), F.bit_xor("texts").alias("texts"))
             .where("n > largest.n").dropDuplicates(["n", "texts"])
             .select("band", F.col("largest.root").alias("widest"), F.ceil(F.col("largest.n") / BLOCK_TEXTS).alias("own"),
                     F.ceil((F.col("n") - F.col("largest.n")) / BLOCK_TEXTS).alias("rest")))
    inside, place = F.col("root") == F.col("widest"), F.xxhash64("text_key")
    return (members.join(mixed, "band")
            .withColumn("block", F.when(inside, F.pmod(place, "own")).otherwise(F.col("own") + F.pmod(place, "rest")))
            .withColumn("other", F.explode(F.sequence(F.when(inside, F.col("own")).otherwise(F.lit(0)), F.col("own") + F.col("rest") - 1)))
            .where("block != other")
            .select("band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "text_key", "root"))


def links_between_classes(shared: DataFrame, links: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links of at least ``least`` similarity between texts that share a bucket but that ``links`` leave in different classes: one for
    each two classes that a task finds to be linked.

    A large bucket is dealt out in blocks and each two blocks are compared on their own, so no task holds a whole bucket.
    """
    classes = star_links(links, "text_key", "centre").withColumnRenamed("node", "text_key")
    members = stored(shared.select("band", "text_key").join(classes, "text_key", "left")
                     .select("band", "text_key", F.coalesce("root", "text_key").alias("root")), "bucket-classes")

    def compare(table: pa.Table) -> pa.Table:
        hashes = WordHashes()
        units = [elements(text, hashes) for text in byte_texts(table, "text")]
        sizes = np.array([len(u) for u in units])
        common = common_elements(units)
        roots = np.unique(table.column("root").to_numpy(), return_inverse=True)[1]
        similarity = common / np.maximum(sizes[:, None] + sizes[None, :] - common, 1)
        a, b = np.nonzero((similarity >= least) & (roots[:, None] < roots[None, :]))
        one = np.unique(roots[a] * len(units) + roots[b], return_index=True)[1]
        keys = table.column("text_key")
        return pa.table({"text_key": keys.take(pa.array(a[one])), "centre": keys.take(pa.array(b[one])), "similarity": similarity[a[one], b[one]]})

    return blocks_to_compare(members).join(texts, "text_key").groupBy("band", "low", "high").applyInArrow(compare, "text_key string, centre string, similarity double")


def similar_links(docs: DataFrame, signed: DataFrame, text_column: str, least: float) -> DataFrame:
    """Links between the keys of different texts of at least ``least`` similarity. They join all such texts that share a
    bucket: each text of a bucket with the bucket's two centres, as far as their similarity holds, and then what
    :func:`links_between_classes` adds.

    One centre is the text that meets the most others over all its buckets. The copies of a text can
    be less alike than each is to that text, so only links to it join them. The other centre is
    the smallest key, which links the texts that are unlike the first. Sizes and centres are stored
    before they are joined: a join of two tables splits the rows of a hot bucket.
    """
    buckets = (signed.where("bands is not null").select("text_key", "bands").dropDuplicates(["text_key"])
               .select("text_key", F.explode("bands").alias("band")))
    sizes = stored(buckets.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "bucket-sizes")
    shared = stored(buckets.join(sizes, "band"), "shared-buckets")
    met = shared.groupBy("text_key").agg(F.sum("n").alias("met"))
    centres = stored(shared.join(met, "text_key").groupBy("band")
                     .agg(F.max(F.struct("met", "text_key"))["text_key"].alias("widest"), F.min("text_key").alias("least")), "bucket-centres")
    pairs = stored(shared.join(centres, "band").select("text_key", F.explode(F.array("widest", "least")).alias("centre"))
                   .where("text_key != centre").distinct(), "candidates")
    wanted = pairs.select("text_key").union(pairs.select("centre")).distinct()
    texts = (docs.select(F.md5(text_column).alias("text_key"), F.col(text_column).alias("text"))
             .join(wanted, "text_key", "left_semi").dropDuplicates(["text_key"]))
    texts = stored(texts, "candidate-texts")
    both = (pairs.join(texts, "text_key")
            .join(texts.select(F.col("text_key").alias("centre"), F.col("text").alias("centre_text")), "centre"))

    def make():
        hashes = WordHashes()

        def compare(table: pa.Table) -> dict:
            known: dict[bytes, np.ndarray] = {}
            values = []
            for text, centre in zip(byte_texts(table, "text"), byte_texts(table, "centre_text")):
                if centre not in known:
                    known = {centre: elements(centre, hashes)}
                values.append(weighted_jaccard(elements(text, hashes), known[centre]))
            return {"similarity": pa.array(values, pa.float64())}

        return compare

    found = append_columns(both, make, [T.StructField("similarity", T.DoubleType())])
    links = stored(found.where(F.col("similarity") >= least).select("text_key", "centre", "similarity"), "centre-links")
    return links.unionByName(links_between_classes(shared, links, texts, least))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: float = 0.8) -> DataFrame:
    """Classes of near-equal texts: the id column, ``text_key`` (of the whole text), ``class_id``
    (smallest id of the class), ``class_size`` (rows) and ``kept`` (on one row's id and text of each class).

    Equal texts are always of one class, also those without words. A null text is of no class: its
    ``class_id`` is its own id, its size 1, and it is kept. Rows may repeat ids; columns besides the
    id are left out. All pairs that share a bucket are linked or compared. A pair at a similarity of 0.8 shares none
    with a probability of 6e-9, and one above it with a lower one.
    """
    def make():
        hashes = WordHashes()
        return lambda table: {"bands": pa.array([band_keys(t, hashes) for t in byte_texts(table, "text")], pa.list_(pa.int64()))}

    narrow = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("text"), F.md5(text_column).alias("text_key"))
    signed = stored(append_columns(narrow, make, [T.StructField("bands", T.ArrayType(T.LongType()))]).drop("text"), "signatures")
    roots = star_links(similar_links(docs, signed, text_column, least), "text_key", "centre")
    texts = (signed.where("text_key is not null").groupBy("text_key").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
             .join(roots.withColumnRenamed("node", "text_key"), "text_key", "left")
             .withColumn("root", F.coalesce("root", "text_key")))
    classes = texts.groupBy("root").agg(F.min(F.struct(F.col("_first").isNull(), "_first", "text_key")).alias("_kept"),
                                        F.sum("_n").alias("class_size"))
    of_text = texts.join(classes, "root").select("text_key", F.col("_kept._first").alias("class_id"), F.col("_kept.text_key").alias("_kept"), "class_size")
    alone = F.col("text_key").isNull()
    return (signed.select("_id", "text_key").join(of_text, "text_key", "left")
            .select(F.col("_id").alias(id_column), "text_key", F.when(alone, F.col("_id")).otherwise(F.col("class_id")).alias("class_id"),
                    F.coalesce("class_size", F.lit(1)).alias("class_size"),
                    (alone | ((F.col("text_key") == F.col("_kept")) & F.col("_id").eqNullSafe(F.col("class_id")))).alias("kept")))


def one_of_each_class(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: float = 0.8) -> DataFrame:
    """``docs`` with one row of every class of near-equal texts, and all rows with a null text."""
    kept = (near_duplicates(docs, id_column, text_column, least).where("kept and text_key is not null")
            .select(F.col(id_column).alias("_id"), F.col("text_key").alias("_key")).distinct())
    keyed = docs.withColumn("_text_key", F.md5(text_column))
    chosen = (keyed.join(kept, (F.col("_text_key") == F.col("_key")) & F.col(id_column).eqNullSafe(F.col("_id")), "left_semi")
              .dropDuplicates(["_text_key"]))
    return chosen.unionByName(keyed.where(F.col(text_column).isNull())).drop("_text_key")
