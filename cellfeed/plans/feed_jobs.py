"""Feed jobs: read the action log, quarantine bad calls, derive posts, edges and timelines.

Each public function takes ``(spark, data_dir)`` where ``data_dir`` holds the raw tables as
``<name>.parquet``, and returns the job's result as a DataFrame.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellfeed.functions.quantiles import median_distinct
from cellfeed.operators import feed, feed_state
from cellfeed.operators import feed_history as history
from cellfeed.operators.ranking import group_rank
from cellfeed.operators.skew import lookup_join
from cellfeed.plans import feed_sql
from cellfeed.plans.io import job, write_parquet
from cellfeed.session import new_work_dir
from cellfeed.sources.tables import read_table

# DuckDB statement of every user's timeline, over the raw ``feed_actions`` table: valid calls,
# posts by highest seq, edges by last call with empty unfollows, two newest posts per author.
REPLAY_TIMELINES_SQL = feed_sql.FEED_STATE + """
SELECT live.follower, live.author, recent.ts, recent.content
FROM live JOIN recent ON live.author = recent.author
WHERE recent.rn <= 2
"""


def replay_timelines_from(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Quarantine invalid calls of ``raw`` and write every user's timeline under ``out_dir``."""
    write_parquet(feed.quarantined_actions(raw), f"{out_dir}/quarantine")
    result = feed.replay_timelines(feed.valid_actions(raw))
    return write_parquet(result, f"{out_dir}/timelines")


@job
def feed_replay_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's timeline: the two newest posts of each author they currently follow.

    Columns follower, author, ts, content. Invalid calls are written, with their reason,
    to a quarantine table beside the timeline table.
    """
    raw = read_table(spark, data_dir, "feed_actions")
    return replay_timelines_from(spark, raw, new_work_dir(spark, "feed_replay_timelines"))


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_actions")


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.valid_actions(_raw(spark, data_dir))


def median_seq(spark: SparkSession, data_dir: str):
    """The median of the distinct call seqs of the log, the default cut point."""
    return median_distinct(_raw(spark, data_dir), "seq")


@job
def action_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The action log with redelivered copies removed: one row per seq, all columns."""
    out = new_work_dir(spark, "action_log_dedup")
    return write_parquet(feed.dedup_actions(_raw(spark, data_dir)), f"{out}/actions")


@job
def action_log_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct call: seq, action, uid, n_targets, reason (null when valid).

    Clean calls and quarantined calls are written as two tables.
    """
    out = new_work_dir(spark, "action_log_validate")
    report = write_parquet(feed.validation_report(_raw(spark, data_dir)), f"{out}/report")
    write_parquet(report.where(F.col("reason").isNull()), f"{out}/clean")
    write_parquet(report.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    return report


@job
def feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts: author, ts, content, seq, post_key; same-ms collisions go to the last call."""
    out = new_work_dir(spark, "feed_publish")
    result = feed.posts(_valid(spark, data_dir)).select("author", "ts", "content", "seq", "post_key")
    return write_parquet(result, f"{out}/posts")


def _write_both_ways(edges: DataFrame, out: str) -> DataFrame:
    """Write an edge set clustered by follower (followees) and by author (fans)."""
    by_follower = write_parquet(edges.repartitionByRange("follower", "author").sortWithinPartitions("follower", "author"),
                                f"{out}/by_follower")
    write_parquet(edges.repartitionByRange("author", "follower").sortWithinPartitions("author", "follower"),
                  f"{out}/by_author")
    return by_follower


@job
def feed_follow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair ever followed with the first follow's seq: follower, author, first_seq."""
    out = new_work_dir(spark, "feed_follow")
    return _write_both_ways(feed.follow_edges(_valid(spark, data_dir)), out)


@job
def feed_unfollow(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live follow graph after every unfollow: follower, author, last_seq."""
    out = new_work_dir(spark, "feed_unfollow")
    return _write_both_ways(feed.live_edges(_valid(spark, data_dir)), out)


@job
def feed_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbox pointers a follow fills in: the author's two newest posts before the first follow."""
    return history.backfill(_valid(spark, data_dir))


@job
def feed_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inbox after fanning out the second half of the log's publishes."""
    out = new_work_dir(spark, "feed_fan_out")
    cut = median_seq(spark, data_dir)
    result = history.fan_out(_valid(spark, data_dir), cut)
    return write_parquet(result.select("follower", "author", "ts", "post_key"), f"{out}/inbox")


@job
def feed_purge_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbox of every pair ever followed, less the pairs whose last call unfollows them."""
    valid = _valid(spark, data_dir)
    recent = feed.newest_posts(feed.posts(valid)).select("author", "ts", "post_key")
    inbox = lookup_join(feed.follow_edges(valid).select("follower", "author"), recent, "author")
    removed = feed.edge_decisions(valid).where(~F.col("live")).select("follower", "author")
    return (inbox.join(removed, ["follower", "author"], "left_anti")
            .select("follower", "author", "ts", "post_key"))


def author_posts(post_df: DataFrame, requests: DataFrame, match: str = "exact") -> DataFrame:
    """All posts of each requested author, oldest first, with a 1-based ``rank``.

    ``match='exact'`` compares authors; ``match='substring'`` keeps posts whose key contains
    ``<request>_`` anywhere, ignoring case, as a literal (no wildcards).
    """
    req = requests.select(F.col("request")).distinct()
    if match == "exact":
        hits = lookup_join(post_df.withColumn("request", F.col("author")), req, "request")
    elif match == "substring":
        hits = req.join(post_df, F.lower(post_df["post_key"]).contains(
            F.lower(F.concat(req["request"], F.lit("_")))))
    else:
        raise ValueError(f"unknown match mode {match!r}")
    hits = hits.select("request", "author", "ts", "content")
    return group_rank(hits, ["request"], [("ts", True), ("author", True)]).select(
        "request", "author", "ts", "content", "rank")


@job
def feed_author_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts of every author anyone follows, oldest first per author (exact match)."""
    valid = _valid(spark, data_dir)
    requests = feed.follow_edges(valid).select(F.col("author").alias("request"))
    return author_posts(feed.posts(valid), requests, "exact")


@job
def feed_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's timeline read from the stored inbox: pointers resolved to post text,
    ordered by author then newest first, as ``pos``."""
    valid = _valid(spark, data_dir)
    return resolve_timeline(feed.inbox_pointers(valid), feed.posts(valid))


def resolve_timeline(inbox: DataFrame, post_df: DataFrame) -> DataFrame:
    """Join inbox pointers to posts by key; dangling pointers give nothing."""
    resolved = inbox.join(post_df.select("post_key", "content"), "post_key")
    ranked = group_rank(resolved, ["follower"], [("author", True), ("ts", False)], "pos")
    return ranked.select("follower", "author", "ts", "content", "pos")


@job
def feed_apply_action_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the second half of the log to the stored state of the first half; return the inbox.

    The second half is merged into the stored posts, edge decisions and empty unfollows; the first
    half's calls are not read again. Writes the new state, the edges both ways, the inbox and the
    quarantined calls.
    """
    out = new_work_dir(spark, "feed_apply_action_batch")
    raw = _raw(spark, data_dir)
    cut = median_seq(spark, data_dir)
    write_parquet(feed.quarantined_actions(raw), f"{out}/quarantine")
    valid = feed.valid_actions(raw)
    stored = {name: write_parquet(table, f"{out}/stored/{name}")
              for name, table in feed_state.state_of(feed.valid_until(valid, cut)).items()}
    state = {name: write_parquet(table, f"{out}/{name}")
             for name, table in feed_state.apply_calls(stored, valid.where(F.col("seq") > F.lit(cut))).items()}
    edges = _write_both_ways(feed_state.live_edges(state), f"{out}/edges")
    inbox = feed.timelines(edges, feed_state.keyed_posts(state))
    return write_parquet(inbox.select("follower", "author", "ts", "post_key"), f"{out}/inbox")


def _write_feed(valid: DataFrame, out: str) -> dict[str, DataFrame]:
    """The tables ``posts``, ``edges`` and ``inbox`` of a feed, written under ``out``."""
    posts = write_parquet(feed.posts(valid), f"{out}/posts")
    edges = write_parquet(feed.live_edges(valid).select("follower", "author"), f"{out}/edges")
    inbox = feed.timelines(edges, posts).select("follower", "author", "ts", "post_key")
    inbox = inbox.repartitionByRange("follower", "author").sortWithinPartitions("follower", "author")
    return {"posts": posts, "edges": edges, "inbox": write_parquet(inbox, f"{out}/inbox")}


def _profile_keys(deletes: DataFrame) -> DataFrame:
    """The users whose profiles the delete log names, as ``user``."""
    return deletes.where("tbl = 'profile' AND row_key IS NOT NULL").select(F.col("row_key").alias("user")).distinct()


def timelines_for_users(inbox: DataFrame, post_df: DataFrame, users: DataFrame) -> DataFrame:
    """Timelines of ``users`` (column ``user``) from stored inbox pointers and posts."""
    wanted = lookup_join(inbox.withColumn("user", F.col("follower")), users, "user", "left_semi")
    return resolve_timeline(wanted.drop("user"), post_df)


@job
def feed_timelines_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timelines of the users whose profiles a delete call names, read from the stored feed tables."""
    stored = _write_feed(_valid(spark, data_dir), new_work_dir(spark, "feed_timelines_for_users"))
    return timelines_for_users(stored["inbox"], stored["posts"], _profile_keys(read_table(spark, data_dir, "cell_deletes")))


def traces_of_users(tables: dict[str, DataFrame], users: DataFrame) -> DataFrame:
    """Per row of ``users``: user, and how many posts, follows, fans and inbox pointers name them."""
    named = [tables["posts"].select(F.col("author").alias("user"), F.lit("posts").alias("kind")),
             tables["edges"].select(F.col("follower").alias("user"), F.lit("follows").alias("kind")),
             tables["edges"].select(F.col("author").alias("user"), F.lit("fans").alias("kind")),
             tables["inbox"].select(F.explode(F.array_distinct(F.array("follower", "author"))).alias("user"),
                                    F.lit("pointers").alias("kind"))]
    kinds = ["posts", "follows", "fans", "pointers"]
    counts = (functools.reduce(DataFrame.unionByName, named).groupBy("user")
              .agg(*[F.count_if(F.col("kind") == F.lit(k)).alias(k) for k in kinds]))
    return users.join(counts, "user", "left").select("user", *[F.coalesce(k, F.lit(0)).alias(k) for k in kinds])


def without_users(table: DataFrame, users: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of ``table`` whose ``columns`` name none of ``users``."""
    for column in columns:
        table = lookup_join(table, users.withColumnRenamed("user", column), column, "left_anti")
    return table


@job
def feed_erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase users with deleted profiles from the stored posts, edges and inboxes, and count what went.

    The remaining rows are written as new tables, so a stopped run leaves the stored ones whole.
    """
    out = new_work_dir(spark, "feed_erase_users")
    stored = _write_feed(_valid(spark, data_dir), f"{out}/stored")
    users = write_parquet(_profile_keys(read_table(spark, data_dir, "cell_deletes").where("kind = 'row'")), f"{out}/users")
    for name, columns in {"posts": ["author"], "edges": ["follower", "author"], "inbox": ["follower", "author"]}.items():
        write_parquet(without_users(stored[name], users, columns), f"{out}/kept/{name}")
    return write_parquet(traces_of_users(stored, users), f"{out}/erased")


def follower_changes(valid: DataFrame) -> DataFrame:
    """Every change of an edge: follower, author, seq, change (1 gained, -1 lost).

    A follow of a live pair ends one live segment and starts the next in the same call, which adds
    up to no change.
    """
    segments = history.live_segments(valid)
    ends = segments.where(F.col("end").isNotNull())
    turns = (segments.select("follower", "author", F.col("start").alias("seq"), F.lit(1).alias("change"))
             .unionByName(ends.select("follower", "author", F.col("end").alias("seq"), F.lit(-1).alias("change"))))
    return (turns.groupBy("follower", "author", "seq").agg(F.sum("change").alias("change"))
            .where(F.col("change") != F.lit(0)))


@job
def follower_growth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Followers gained, lost and held by each author on every UTC day that changed them."""
    raw = _raw(spark, data_dir)
    received = (raw.where(feed.normalized_action().isin("follow", "unfollow"))
                .groupBy("seq").agg(F.min("received_at").cast("date").alias("day")))
    daily = (follower_changes(feed.valid_actions(raw)).join(received, "seq").groupBy("author", "day")
             .agg(F.count_if(F.col("change") > 0).alias("gained"), F.count_if(F.col("change") < 0).alias("lost")))
    so_far = Window.partitionBy("author").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("followers", F.sum(F.col("gained") - F.col("lost")).over(so_far))


@job
def trending_words_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five words of each UTC day whose posts rose most against the mean of the seven days before.

    ``rise`` is seven times the day's posts with the word less those of the seven days before.
    """
    words = F.array_distinct(F.filter(F.split("content", " "), lambda w: w != F.lit("")))
    daily = (feed.posts(_valid(spark, data_dir))
             .select(F.floor(F.col("ts") / F.lit(86_400_000)).cast("int").alias("n"), F.explode(words).alias("word"))
             .groupBy("n", "word").agg(F.count(F.lit(1)).alias("posts")))
    week_before = Window.partitionBy("word").orderBy("n").rangeBetween(-7, -1)
    risen = daily.withColumn("rise", 7 * F.col("posts") - F.coalesce(F.sum("posts").over(week_before), F.lit(0)))
    best = Window.partitionBy("n").orderBy(F.col("rise").desc(), "word")
    return (risen.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= F.lit(5))
            .select(F.date_from_unix_date("n").alias("day"), "rank", "word", "posts", "rise"))


@job
def timelines_as_of_seq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's timeline as it stood after the median call."""
    cut = median_seq(spark, data_dir)
    return feed.replay_timelines(feed.valid_until(_valid(spark, data_dir), cut))


@job
def post_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid publish: seq, post_key and the author and time read back from the key."""
    pubs = feed.publishes(_valid(spark, data_dir))
    key = feed.post_key(F.col("author"), F.col("ts"))
    tail = F.substring_index(key, "_", -1)
    return pubs.select(
        "seq", key.alias("post_key"),
        F.substring(key, F.lit(1), F.length(key) - F.length(tail) - 1).alias("key_author"),
        tail.cast("long").alias("key_ts"))


@job
def follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user in the live graph: fans (live edges into) and follows (live edges out)."""
    edges = feed.live_edges(_valid(spark, data_dir))
    fans = edges.groupBy(F.col("author").alias("user")).agg(F.count(F.lit(1)).alias("fans"))
    follows = edges.groupBy(F.col("follower").alias("user")).agg(F.count(F.lit(1)).alias("follows"))
    return (fans.join(follows, "user", "full")
            .select("user", F.coalesce("fans", F.lit(0)).alias("fans"),
                    F.coalesce("follows", F.lit(0)).alias("follows")))


def top_authors(edges: DataFrame, k: int = 10) -> DataFrame:
    """The k authors with most live followers: rank, author, fans (ties by author)."""
    fans = edges.groupBy("author").agg(F.count(F.lit(1)).alias("fans"))
    top = fans.orderBy(F.col("fans").desc(), F.col("author")).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.col("fans").desc(), F.col("author")))
                      .cast("int").alias("rank"), "author", "fans")


@job
def top_authors_by_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten authors with the most current followers."""
    return top_authors(feed.live_edges(_valid(spark, data_dir)), 10)


@job
def mutual_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered pairs of distinct users who follow each other: user_a < user_b."""
    edges = feed.live_edges(_valid(spark, data_dir)).select("follower", "author")
    a = edges.where(F.col("follower") < F.col("author")).select(
        F.col("follower").alias("user_a"), F.col("author").alias("user_b"))
    b = edges.where(F.col("author") < F.col("follower")).select(
        F.col("author").alias("user_a"), F.col("follower").alias("user_b"))
    return a.join(b, ["user_a", "user_b"])


@job
def inbox_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user with a non-empty timeline: entries and distinct authors."""
    tl = feed.replay_timelines(_valid(spark, data_dir))
    per_pair = tl.groupBy("follower", "author").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy("follower").agg(F.sum("n").cast("long").alias("entries"),
                                            F.count(F.lit(1)).alias("authors"))


@job
def fan_out_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: how many followers its publish reached at that moment."""
    return history.reach_at_publish(_valid(spark, data_dir))


@job
def same_ms_post_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(author, ts) groups with several publishes: how many, which seq kept, how many lost."""
    pubs = feed.publishes(_valid(spark, data_dir))
    return (pubs.groupBy("author", "ts")
            .agg(F.count(F.lit(1)).alias("publishes"), F.max("seq").alias("kept_seq"))
            .where(F.col("publishes") > 1)
            .withColumn("lost", F.col("publishes") - 1))


@job
def posts_per_author_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and characters (code points) per author and UTC day of the post time."""
    post_df = feed.posts(_valid(spark, data_dir))
    # The UTC calendar day of an epoch-ms time, independent of the session time zone.
    day = F.date_from_unix_date(F.floor(F.col("ts") / F.lit(86_400_000)).cast("int"))
    return (post_df.groupBy("author", day.alias("day"))
            .agg(F.count(F.lit(1)).alias("posts"), F.sum(F.length("content")).cast("long").alias("chars")))


@job
def approx_distinct_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users that ever followed each author (HyperLogLog++, 1% rsd)."""
    calls = feed.edge_calls(_valid(spark, data_dir)).where(F.col("action") == F.lit("follow"))
    return calls.groupBy("author").agg(
        F.approx_count_distinct("follower", 0.01).cast("double").alias("est_followers"))


@job
def approx_post_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of post length (code points) per client."""
    pubs = (_valid(spark, data_dir).where(F.col("action") == F.lit("publish"))
            .dropDuplicates(["seq"]).select("client", F.length("content").alias("len")))
    q = pubs.groupBy("client").agg(
        F.percentile_approx("len", [0.25, 0.5, 0.75, 0.99], 10000).alias("q"),
        F.count(F.lit(1)).alias("n"))
    return q.select("client", *[F.col("q")[i].cast("long").alias(n)
                                for i, n in enumerate(["p25", "p50", "p75", "p99"])], "n")
