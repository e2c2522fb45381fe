"""Homomorphic multiset fingerprints of documents, in DataFrame expressions alone.

Each paragraph hashes to a wide vector, and a document's fingerprint is the sum of its
paragraphs' vectors, every component modulo a power of two. The order of paragraphs does not
matter, and one can be inserted or deleted by adding or subtracting its vector.

A vector has two parts. The first are ``EXACT`` sums of 32-bit hashes of the paragraph: they tell
equal documents from different ones. The second are counters, one for each of 60 hash bits, of the
clauses in the paragraph whose hash has that bit set. Taken as counts above or below half of the
clauses, their angle shows how much of two documents is alike, also when a change falls inside a
paragraph. Three counters share a 60-bit word, and words are summed modulo 2**60.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Number of exact 32-bit components.
EXACT = 4
#: Counters per word, bits of a counter, and the lowest bit of each counter.
PER_WORD, WIDTH = 3, 20
UNITS = sum(1 << WIDTH * k for k in range(PER_WORD))
WORD_MASK = (1 << PER_WORD * WIDTH) - 1


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def exact_part(text: Column) -> Column:
    """Sums of the hashes of the paragraphs (trimmed lines that are not blank), modulo 2**32."""
    hashes = F.transform(F.filter(F.split(text, "\n"), lambda p: F.trim(p) != ""), lambda p: F.xxhash64(F.trim(p)))

    def total(all_hashes: Column, part: int) -> Column:
        def add(a: Column, h: Column) -> Column:
            h = F.xxhash64(h, F.lit(part)) if part > 1 else h
            return a + (F.shiftrightunsigned(h, 32) if part % 2 else h.bitwiseAND(0xFFFFFFFF))
        return F.aggregate(all_hashes, F.lit(0).cast("long"), add).bitwiseAND(0xFFFFFFFF)

    return bound(hashes, lambda hs: F.array(*[total(hs, part) for part in range(EXACT)]))


def counter_part(text: Column) -> Column:
    """The counters of a text's clauses, in ``WIDTH`` words, and the number of clauses."""
    hashes = F.transform(F.filter(F.split(text, r"[.,;:!?|\n]+ *"), lambda c: c != ""), lambda c: F.xxhash64(c))

    def word(all_hashes: Column, shift: int) -> Column:
        return F.aggregate(all_hashes, F.lit(0).cast("long"), lambda a, h: (
            (a + F.shiftrightunsigned(h, shift).bitwiseAND(UNITS)).bitwiseAND(WORD_MASK)))

    return bound(hashes, lambda hs: F.array(*[word(hs, k) for k in range(WIDTH)], F.size(hs).cast("long")))


def fingerprint(exact: Column, counters: Column) -> Column:
    """Both parts as lowercase hex of fixed width."""
    return F.lower(F.concat(F.array_join(F.transform(exact, lambda x: F.lpad(F.hex(x), 8, "0")), ""),
                            F.array_join(F.transform(counters, lambda x: F.lpad(F.hex(x), 15, "0")), "")))


def likeness(exact_a: Column, counters_a: Column, exact_b: Column, counters_b: Column) -> Column:
    """1 for equal fingerprints, else the cosine of the counters, from 0 to 1."""
    def signed(counters: Column) -> Column:
        each = [F.shiftright(F.get(counters, F.lit(k)), WIDTH * part).bitwiseAND((1 << WIDTH) - 1) * 2.0 - F.get(counters, F.lit(WIDTH))
                for k in range(WIDTH) for part in range(PER_WORD)]
        return F.array(*each)

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)

    def cosine(pair: Column) -> Column:
        a, b = pair["a"], pair["b"]
        norms = F.sqrt(dot(a, a) * dot(b, b))
        return F.when(norms > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), dot(a, b) / norms))).otherwise(0.0)

    same = (exact_a == exact_b) & (counters_a == counters_b)
    return F.when(same, 1.0).otherwise(bound(F.struct(signed(counters_a).alias("a"), signed(counters_b).alias("b")), cosine))


def with_fingerprint(docs: DataFrame, text_column: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each text. A null text is one without paragraphs, as an
    empty one is. An input column called ``name`` is replaced."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.withColumn(name, fingerprint(exact_part(text), counter_part(text)))


def id_blocks(docs: DataFrame, id_column: str) -> tuple[Column, list]:
    """An expression that puts ascending ids into three times as many blocks as the session
    shuffles to, and the ids that begin the blocks after the first."""
    count = 3 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / count for k in range(1, count)]
    found, least = docs.agg(F.percentile_approx(id_column, shares, 20 * count), F.min(id_column)).first()
    starts = sorted({x for x in found or [] if x > least})
    if not starts:
        return F.lit(0), starts
    bounds, steps = F.array(*map(F.lit, starts)), [1 << b for b in range(len(starts).bit_length() - 1, -1, -1)]

    def descend(at: Column, step: Column) -> Column:
        return F.when((at + step <= len(starts)) & (F.get(bounds, at + step - 1) <= F.col(id_column)), at + step).otherwise(at)

    return F.when(F.col(id_column).isNull(), 0).otherwise(F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), descend)), starts


def compare_with_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of all texts, of edited texts and of their neighbours.

    The edited text has the last half of the code points, rounded down, replaced by as many from
    the start of the next document, or by all it has. Documents follow each other by id, equal ids
    by text, null ids first; after the last comes the first. Returns the id column, ``n_chars``,
    ``edited_text``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``. A
    null text is empty; other columns are left out. Ids are numbers.

    Blocks of neighbouring ids are ordered apart from each other. The rows that begin a block also
    close the block before it, as guests, so that its last row finds its next.
    """
    block, starts = id_blocks(docs, id_column)
    text = F.coalesce(F.col(text_column), F.lit(""))
    narrow = docs.select(F.col(id_column).alias("id"), text.alias("text"), block.alias("block"))
    own = narrow.withColumn("exact", exact_part(F.col("text"))).withColumn("counters", counter_part(F.col("text")))
    nulls = docs.where(F.col(id_column).isNull()).limit(1).count()
    first = F.col("id").isNull() if nulls else F.col("id") == F.lit(docs.agg(F.min(id_column)).first()[0])
    begins = F.when(first, len(starts)).when(F.col("id").isin(starts), F.col("block") - 1)
    placed = own.withColumn("place", F.explode(F.filter(F.array(F.struct(F.col("block").alias("block"), F.lit(False).alias("guest")),
                                                                F.struct(begins.alias("block"), F.lit(True).alias("guest"))), lambda p: p["block"].isNotNull())))
    order = Window.partitionBy("place.block").orderBy("place.guest", "id", "text")
    pairs = placed.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in ("text", "exact", "counters")]).where(~F.col("place.guest"))
    size, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = pairs.withColumn("edited_text", F.concat(F.substring("text", F.lit(1), size - half), F.substring("next_text", F.lit(1), half)))
    edited = (edited.withColumn("edited_exact", exact_part(F.col("edited_text")))
              .withColumn("edited_counters", counter_part(F.col("edited_text"))))
    return edited.select(
        F.col("id").alias(id_column), size.cast("long").alias("n_chars"), "edited_text",
        fingerprint(F.col("exact"), F.col("counters")).alias("fingerprint"),
        fingerprint(F.col("edited_exact"), F.col("edited_counters")).alias("edited_fingerprint"),
        likeness(F.col("exact"), F.col("counters"), F.col("edited_exact"), F.col("edited_counters")).alias("near_edited"),
        likeness(F.col("exact"), F.col("counters"), F.col("next_exact"), F.col("next_counters")).alias("near_next"))
