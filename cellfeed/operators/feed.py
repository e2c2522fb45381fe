"""The follower feed as relational operators over the action log.

The log holds publish, follow and unfollow calls. Rather than replaying calls one at a time,
every piece of feed state is an aggregate of the log:

* a post is the highest-seq publish of an ``(author, ts)``;
* an edge ``follower -> author`` is decided by the highest-seq follow or unfollow naming it,
  where an unfollow with an empty (not null) list unfollows every author the user named before it;
* an inbox or timeline holds, per live edge, the author's two newest posts by ``ts``.

Because each is a max-by-seq aggregate, the result depends only on the set of valid calls,
not on their order in the file, and redelivered copies of a call (same ``seq``) are harmless.
Operators that count calls deduplicate on ``seq`` themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellfeed.operators.skew import lookup_join

# The three call kinds of the feed.
VALID_ACTIONS = ("publish", "follow", "unfollow")

# Newest posts kept per follower and author in an inbox.
INBOX_VERSIONS = 2


def normalized_action(col: str = "action") -> Column:
    return F.lower(F.trim(F.col(col)))


def clean_targets(col: str = "targets") -> Column:
    """Targets trimmed of surrounding spaces, with null and empty ids dropped; null without a list."""
    trimmed = F.transform(F.col(col), lambda t: F.trim(t))
    return F.filter(trimmed, lambda t: t.isNotNull() & (t != F.lit("")))


def rejection_reason() -> Column:
    """First failed rule of a call, or null for a valid call."""
    act = normalized_action()
    return (F.when(F.col("uid").isNull(), F.lit("null_uid"))
            .when(act.isNull() | ~act.isin(*VALID_ACTIONS), F.lit("bad_action"))
            .when((act == F.lit("publish")) & F.col("content").isNull(), F.lit("no_content")))


def classify_actions(raw: DataFrame) -> DataFrame:
    """Add ``act`` (normalized action), ``tgts`` (clean targets) and ``reason`` to raw calls."""
    return (raw
            .withColumn("act", normalized_action())
            .withColumn("tgts", clean_targets())
            .withColumn("reason", rejection_reason()))


def dedup_actions(raw: DataFrame) -> DataFrame:
    """One row per call: redelivered copies share a ``seq`` and are identical."""
    return raw.dropDuplicates(["seq"])


def validation_report(raw: DataFrame) -> DataFrame:
    """Per distinct call: seq, action (normalized when valid), uid, n_targets, reason."""
    c = classify_actions(dedup_actions(raw))
    return c.select(
        "seq",
        F.when(F.col("reason").isNull(), F.col("act")).otherwise(F.col("action")).alias("action"),
        "uid",
        F.when(F.col("act") == F.lit("publish"), F.lit(0))
         .otherwise(F.size(F.coalesce("tgts", F.array().cast("array<string>")))).cast("int").alias("n_targets"),
        "reason",
    )


def quarantined_actions(raw: DataFrame) -> DataFrame:
    """Invalid calls, one per seq, with every raw column and the reason."""
    c = classify_actions(raw).where(F.col("reason").isNotNull())
    return dedup_actions(c).drop("act", "tgts")


def valid_actions(raw: DataFrame) -> DataFrame:
    """Valid calls with normalized ``action`` and clean ``targets``.

    Copies of a call may remain; every aggregate built on this is idempotent under them.
    """
    c = classify_actions(raw).where(F.col("reason").isNull())
    return c.select("seq", F.col("act").alias("action"), "uid", F.col("tgts").alias("targets"),
                    "content", "ts", "client")


def valid_until(valid: DataFrame, cut: int | None) -> DataFrame:
    """Valid calls with ``seq <= cut`` (all when cut is None)."""
    return valid if cut is None else valid.where(F.col("seq") <= F.lit(cut))


def post_key(author: Column, ts: Column) -> Column:
    """Row key of a post: ``<author>_<epoch ms>``."""
    return F.concat_ws("_", author, ts.cast("string"))


def publishes(valid: DataFrame) -> DataFrame:
    """Distinct publish calls: author, ts, content, seq."""
    return (valid.where(F.col("action") == F.lit("publish"))
            .select(F.col("uid").alias("author"), "ts", "content", "seq")
            .dropDuplicates(["seq"]))


def posts(valid: DataFrame) -> DataFrame:
    """Stored posts: per (author, ts) the highest-seq publish wins.

    Columns author, ts, content, seq, post_key. The aggregate keys on (author, ts), so a
    prolific author spreads over many groups and partial aggregation runs map-side.
    """
    return (valid.where(F.col("action") == F.lit("publish"))
            .groupBy(F.col("uid").alias("author"), "ts")
            .agg(F.max_by("content", "seq").alias("content"), F.max("seq").alias("seq"))
            .withColumn("post_key", post_key(F.col("author"), F.col("ts"))))


def edge_calls(valid: DataFrame) -> DataFrame:
    """Follow and unfollow calls exploded to one row per named pair:
    follower, author, seq, action."""
    return (valid.where(F.col("action").isin("follow", "unfollow"))
            .select(F.col("uid").alias("follower"), F.explode("targets").alias("author"),
                    "seq", "action"))


def wipes(valid: DataFrame) -> DataFrame:
    """Unfollow calls with an empty list, which name everybody: follower, seq. A null list names nobody."""
    return (valid.where((F.col("action") == F.lit("unfollow")) & F.col("targets").isNotNull() & (F.size("targets") == 0))
            .select(F.col("uid").alias("follower"), "seq"))


def edge_decisions(valid: DataFrame) -> DataFrame:
    """Per named pair: follower, author, last_action, last_seq, first_seq, live.

    ``live`` holds when the highest-seq call naming the pair is a follow and no empty
    unfollow by the follower came after it (such an unfollow covers every author named
    before it). The empty unfollows reduce to one row per follower before the join.
    """
    named = (edge_calls(valid)
             .groupBy("follower", "author")
             .agg(F.max_by("action", "seq").alias("last_action"),
                  F.max("seq").alias("last_seq"),
                  F.min("seq").alias("first_seq")))
    last_wipe = wipes(valid).groupBy("follower").agg(F.max("seq").alias("wipe_seq"))
    return (lookup_join(named, last_wipe, "follower", "left")
            .withColumn("live", (F.col("last_action") == F.lit("follow"))
                        & (F.col("wipe_seq").isNull() | (F.col("wipe_seq") < F.col("last_seq"))))
            .drop("wipe_seq"))


def live_edges(valid: DataFrame) -> DataFrame:
    """Current follow graph: follower, author, last_seq (the deciding follow)."""
    return (edge_decisions(valid).where("live")
            .select("follower", "author", "last_seq"))


def follow_edges(valid: DataFrame) -> DataFrame:
    """Every pair ever followed: follower, author, first_seq (unfollows ignored)."""
    return (edge_calls(valid).where(F.col("action") == F.lit("follow"))
            .groupBy("follower", "author").agg(F.min("seq").alias("first_seq")))


def newest_posts(post_df: DataFrame, n: int = INBOX_VERSIONS) -> DataFrame:
    """The n newest posts of each author by ts, with ``rank`` 1 for the newest.

    The literal limit lets Catalyst insert a partial WindowGroupLimit before the shuffle,
    so a prolific author sends at most n rows per map partition.
    """
    w = Window.partitionBy("author").orderBy(F.col("ts").desc())
    return (post_df.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= F.lit(n)))


def timelines(edges: DataFrame, post_df: DataFrame, n: int = INBOX_VERSIONS) -> DataFrame:
    """Live edges joined to each author's n newest posts: follower, author, ts, content, post_key.

    Ranking happens before the join (Catalyst will not push a window below it), so the
    fan-out join carries at most n rows per author on the post side; a heavily followed
    author's edges are split over many tasks (see :mod:`cellfeed.operators.skew`).
    """
    recent = newest_posts(post_df, n).select("author", "ts", "content", "post_key")
    joined = lookup_join(edges.select("follower", "author"), recent, "author")
    return joined.select("follower", "author", "ts", "content", "post_key")


def replay_timelines(valid: DataFrame, n: int = INBOX_VERSIONS) -> DataFrame:
    """Every user's timeline after all calls in ``valid``: follower, author, ts, content."""
    return timelines(live_edges(valid), posts(valid), n).select("follower", "author", "ts", "content")


def inbox_pointers(valid: DataFrame, n: int = INBOX_VERSIONS) -> DataFrame:
    """Inbox after all calls: follower, author, ts, post_key."""
    return timelines(live_edges(valid), posts(valid), n).select("follower", "author", "ts", "post_key")
