"""DuckDB statements of the feed jobs over the raw ``feed_actions`` table.

They restate each result directly in SQL, with brute-force joins where the jobs use running
aggregates, so tests can compare the two. ``FEED_STATE`` holds the shared definitions:
valid calls, posts, named pairs, empty unfollows, edge decisions and live edges.
"""

FEED_STATE = """
WITH valid AS (
  SELECT seq, lower(trim(action)) AS act, uid, ts, content, client,
         list_filter(list_transform(targets, lambda t: trim(t)),
                     lambda t: t IS NOT NULL AND t <> '') AS tg
  FROM feed_actions
  WHERE uid IS NOT NULL AND lower(trim(action)) IN ('publish', 'follow', 'unfollow')
    AND NOT (lower(trim(action)) = 'publish' AND content IS NULL)),
posts AS (
  SELECT uid AS author, ts, arg_max(content, seq) AS content, max(seq) AS seq
  FROM valid WHERE act = 'publish' GROUP BY uid, ts),
named AS (
  SELECT DISTINCT uid AS follower, unnest(tg) AS author, seq, act
  FROM valid WHERE act IN ('follow', 'unfollow')),
wiped AS (
  SELECT DISTINCT uid AS follower, seq FROM valid WHERE act = 'unfollow' AND len(tg) = 0),
decided AS (
  SELECT follower, author, arg_max(act, seq) AS last_act, max(seq) AS last_seq
  FROM named GROUP BY follower, author),
live AS (
  SELECT d.follower, d.author, d.last_seq FROM decided d
  WHERE d.last_act = 'follow'
    AND NOT EXISTS (SELECT 1 FROM wiped w WHERE w.follower = d.follower AND w.seq > d.last_seq)),
recent AS (
  SELECT *, row_number() OVER (PARTITION BY author ORDER BY ts DESC) AS rn FROM posts),
cutv AS (
  SELECT median(seq) AS cut FROM (SELECT DISTINCT seq FROM feed_actions))
"""

# Timeline keys of every user after all calls.
REPLAY_POINTERS = FEED_STATE + """
SELECT live.follower, live.author, recent.ts, live.author || '_' || recent.ts AS post_key
FROM live JOIN recent ON live.author = recent.author WHERE recent.rn <= 2
"""

# Deduplicated log: the distinct rows.
ACTION_LOG_DEDUP_SQL = "SELECT DISTINCT * FROM feed_actions"

# Validation report per distinct call.
ACTION_LOG_VALIDATE_SQL = """
WITH d AS (SELECT DISTINCT * FROM feed_actions),
c AS (SELECT *, lower(trim(action)) AS act,
        len(list_filter(list_transform(coalesce(targets, []::VARCHAR[]), lambda t: trim(t)),
                        lambda t: t IS NOT NULL AND t <> '')) AS nt,
        CASE WHEN uid IS NULL THEN 'null_uid'
             WHEN lower(trim(action)) IS NULL
               OR lower(trim(action)) NOT IN ('publish', 'follow', 'unfollow') THEN 'bad_action'
             WHEN lower(trim(action)) = 'publish' AND content IS NULL THEN 'no_content'
        END AS reason
      FROM d)
SELECT seq, CASE WHEN reason IS NULL THEN act ELSE action END AS action, uid,
       CAST(CASE WHEN act = 'publish' THEN 0 ELSE nt END AS INTEGER) AS n_targets, reason
FROM c
"""

# Stored posts.
FEED_PUBLISH_SQL = FEED_STATE + """
SELECT author, ts, content, seq, author || '_' || ts AS post_key FROM posts
"""

# Pairs ever followed.
FEED_FOLLOW_SQL = FEED_STATE + """
SELECT follower, author, min(seq) AS first_seq FROM named WHERE act = 'follow' GROUP BY ALL
"""

# Live edges.
FEED_UNFOLLOW_SQL = FEED_STATE + "SELECT follower, author, last_seq FROM live"

# Two newest posts published before each pair's first follow.
FEED_BACKFILL_SQL = FEED_STATE + """
, fe AS (SELECT follower, author, min(seq) AS first_seq FROM named WHERE act = 'follow' GROUP BY ALL)
, bf AS (SELECT fe.follower, fe.author, p.ts,
                row_number() OVER (PARTITION BY fe.follower, fe.author ORDER BY p.ts DESC) AS rn
         FROM fe JOIN posts p ON p.author = fe.author AND p.seq < fe.first_seq)
SELECT follower, author, ts, author || '_' || ts AS post_key FROM bf WHERE rn <= 2
"""

# Inbox after fanning out the publishes after the median call.
FEED_FAN_OUT_SQL = FEED_STATE + """
, pvalid AS (SELECT * FROM valid WHERE seq <= (SELECT cut FROM cutv))
, pposts AS (SELECT uid AS author, ts, max(seq) AS seq FROM pvalid WHERE act = 'publish' GROUP BY ALL)
, pnamed AS (SELECT * FROM named WHERE seq <= (SELECT cut FROM cutv))
, pdecided AS (SELECT follower, author, arg_max(act, seq) AS last_act, max(seq) AS last_seq
               FROM pnamed GROUP BY ALL)
, plive AS (SELECT d.follower, d.author FROM pdecided d WHERE d.last_act = 'follow'
            AND NOT EXISTS (SELECT 1 FROM wiped w WHERE w.follower = d.follower
                            AND w.seq > d.last_seq AND w.seq <= (SELECT cut FROM cutv)))
, precent AS (SELECT *, row_number() OVER (PARTITION BY author ORDER BY ts DESC) AS rn FROM pposts)
, prior AS (SELECT plive.follower, plive.author, precent.ts FROM plive
            JOIN precent ON plive.author = precent.author WHERE precent.rn <= 2)
, newposts AS (SELECT DISTINCT uid AS author, ts, seq FROM valid
               WHERE act = 'publish' AND seq > (SELECT cut FROM cutv))
, cand AS (SELECT p.author, p.ts, p.seq AS s, n.follower,
                  arg_max(n.act, n.seq) AS la, max(n.seq) AS ls
           FROM newposts p JOIN named n ON n.author = p.author AND n.seq < p.seq
           GROUP BY p.author, p.ts, p.seq, n.follower)
, fresh AS (SELECT follower, author, ts FROM cand c WHERE la = 'follow'
            AND NOT EXISTS (SELECT 1 FROM wiped w WHERE w.follower = c.follower
                            AND w.seq > c.ls AND w.seq < c.s))
, allptr AS (SELECT follower, author, ts FROM prior UNION SELECT follower, author, ts FROM fresh)
SELECT follower, author, ts, author || '_' || ts AS post_key FROM (
  SELECT *, row_number() OVER (PARTITION BY follower, author ORDER BY ts DESC) AS rn FROM allptr)
WHERE rn <= 2
"""

# Inbox of pairs ever followed, minus pairs whose last call unfollows them.
FEED_PURGE_INBOX_SQL = FEED_STATE + """
, ever AS (SELECT DISTINCT follower, author FROM named WHERE act = 'follow')
SELECT e.follower, e.author, r.ts, e.author || '_' || r.ts AS post_key
FROM ever e JOIN recent r ON r.author = e.author AND r.rn <= 2
WHERE EXISTS (SELECT 1 FROM live l WHERE l.follower = e.follower AND l.author = e.author)
"""

# Posts of every followed author, oldest first.
FEED_AUTHOR_POSTS_SQL = FEED_STATE + """
, req AS (SELECT DISTINCT author AS request FROM named WHERE act = 'follow')
SELECT req.request, p.author, p.ts, p.content,
       CAST(row_number() OVER (PARTITION BY req.request ORDER BY p.ts) AS INTEGER) AS rank
FROM req JOIN posts p ON p.author = req.request
"""

# Timeline resolved from the inbox, grouped by author, newest first.
FEED_TIMELINE_SQL = FEED_STATE + """
SELECT live.follower, live.author, recent.ts, recent.content,
       CAST(row_number() OVER (PARTITION BY live.follower ORDER BY live.author, recent.ts DESC)
            AS INTEGER) AS pos
FROM live JOIN recent ON live.author = recent.author WHERE recent.rn <= 2
"""

# Inbox after a batch equals the replayed timeline keys.
FEED_APPLY_ACTION_BATCH_SQL = REPLAY_POINTERS

# Timelines from the calls up to the median call.
TIMELINES_AS_OF_SEQ_SQL = FEED_STATE.replace(
    "  FROM feed_actions\n  WHERE uid IS NOT NULL",
    "  FROM feed_actions\n  WHERE seq <= (SELECT median(seq) FROM (SELECT DISTINCT seq FROM feed_actions))"
    " AND uid IS NOT NULL", 1) + """
SELECT live.follower, live.author, recent.ts, recent.content
FROM live JOIN recent ON live.author = recent.author WHERE recent.rn <= 2
"""

# Post keys and the author and time read back from them.
POST_KEYS_SQL = FEED_STATE + """
, k AS (SELECT DISTINCT seq, uid || '_' || ts AS post_key FROM valid WHERE act = 'publish')
SELECT seq, post_key, post_key[1:length(post_key) - length(split_part(post_key, '_', -1)) - 1] AS key_author,
       CAST(split_part(post_key, '_', -1) AS BIGINT) AS key_ts
FROM k
"""

# Live followers and followees per user.
FOLLOWER_COUNTS_SQL = FEED_STATE + """
, u AS (SELECT author AS u FROM live UNION SELECT follower FROM live)
SELECT u.u AS "user",
       (SELECT count(*) FROM live WHERE live.author = u.u) AS fans,
       (SELECT count(*) FROM live WHERE live.follower = u.u) AS follows
FROM u
"""

# Ten most followed authors.
TOP_AUTHORS_BY_FOLLOWERS_SQL = FEED_STATE + """
, f AS (SELECT author, count(*) AS fans FROM live GROUP BY author)
SELECT CAST(rank AS INTEGER) AS rank, author, fans FROM (
  SELECT row_number() OVER (ORDER BY fans DESC, author) AS rank, author, fans FROM f)
WHERE rank <= 10
"""

# Pairs following each other.
MUTUAL_FOLLOWS_SQL = FEED_STATE + """
SELECT a.follower AS user_a, a.author AS user_b FROM live a
JOIN live b ON a.follower = b.author AND a.author = b.follower
WHERE a.follower < a.author
"""

# Timeline entries and authors per user.
INBOX_SIZES_SQL = FEED_STATE + """
, tl AS (SELECT live.follower, live.author FROM live JOIN recent ON live.author = recent.author
         WHERE recent.rn <= 2)
SELECT follower, count(*) AS entries, count(DISTINCT author) AS authors FROM tl GROUP BY follower
"""

# Followers live just before each post's winning publish.
FAN_OUT_VOLUME_SQL = FEED_STATE + """
, cand AS (SELECT p.author, p.ts, p.seq AS s, n.follower,
                  arg_max(n.act, n.seq) AS la, max(n.seq) AS ls
           FROM posts p JOIN named n ON n.author = p.author AND n.seq < p.seq
           GROUP BY p.author, p.ts, p.seq, n.follower)
, r AS (SELECT author, ts, count(*) AS reach FROM cand c WHERE la = 'follow'
        AND NOT EXISTS (SELECT 1 FROM wiped w WHERE w.follower = c.follower
                        AND w.seq > c.ls AND w.seq < c.s)
        GROUP BY author, ts)
SELECT p.author, p.ts, p.seq, coalesce(r.reach, 0) AS reach
FROM posts p LEFT JOIN r ON r.author = p.author AND r.ts = p.ts
"""

# Same-millisecond publish collisions.
SAME_MS_POST_COLLISIONS_SQL = FEED_STATE + """
, pubs AS (SELECT DISTINCT uid AS author, ts, seq FROM valid WHERE act = 'publish')
SELECT author, ts, count(*) AS publishes, max(seq) AS kept_seq, count(*) - 1 AS lost
FROM pubs GROUP BY author, ts HAVING count(*) > 1
"""

# Daily posts and characters per author.
POSTS_PER_AUTHOR_DAY_SQL = FEED_STATE + """
SELECT author, CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(*) AS posts,
       CAST(sum(length(content)) AS BIGINT) AS chars
FROM posts GROUP BY ALL
"""

_PROFILES = "SELECT DISTINCT row_key FROM cell_deletes WHERE tbl = 'profile' AND row_key IS NOT NULL"

# Timelines of users whose profiles a delete call names.
FEED_TIMELINES_FOR_USERS_SQL = FEED_STATE + f"""
SELECT follower, author, ts, content,
       CAST(row_number() OVER (PARTITION BY follower ORDER BY author, ts DESC) AS INTEGER) AS pos
FROM live JOIN recent USING (author) WHERE rn <= 2 AND follower IN ({_PROFILES})
"""

# What is stored of users with deleted profiles.
FEED_ERASE_USERS_SQL = FEED_STATE + f"""
, inbox AS (SELECT follower, author, ts FROM live JOIN recent USING (author) WHERE rn <= 2)
SELECT row_key AS user, (SELECT count(*) FROM posts WHERE author = row_key) AS posts,
       (SELECT count(*) FROM live WHERE follower = row_key) AS follows,
       (SELECT count(*) FROM live WHERE author = row_key) AS fans,
       (SELECT count(*) FROM inbox WHERE follower = row_key OR author = row_key) AS pointers
FROM ({_PROFILES} AND kind = 'row')
"""

# Daily followers of each author: a pair is live after a call that follows it, until the next call that
# unfollows it or everybody.
FOLLOWER_GROWTH_DAILY_SQL = FEED_STATE + """
, calls AS (
  SELECT follower, author, seq, act = 'follow' AS live FROM named
  UNION SELECT p.follower, p.author, w.seq, false
  FROM (SELECT DISTINCT follower, author FROM named) p JOIN wiped w ON w.follower = p.follower),
turns AS (
  SELECT *, coalesce(lag(live) OVER (PARTITION BY follower, author ORDER BY seq), false) AS was FROM calls),
days AS (
  SELECT author, CAST(received_at AS DATE) AS day, count(*) FILTER (WHERE live) AS gained,
         count(*) FILTER (WHERE NOT live) AS lost
  FROM turns JOIN (SELECT DISTINCT seq, received_at FROM feed_actions) USING (seq) WHERE live <> was GROUP BY ALL)
SELECT *, CAST(sum(gained - lost) OVER (PARTITION BY author ORDER BY day) AS BIGINT) AS followers FROM days
"""

# The five words of each day that rose most.
TRENDING_WORDS_DAILY_SQL = FEED_STATE + """
, held AS (
  SELECT DISTINCT author, ts, CAST(floor(ts / 86400000) AS INTEGER) AS n, unnest(string_split(content, ' ')) AS word
  FROM posts),
daily AS (SELECT n, word, count(*) AS posts FROM held WHERE word <> '' GROUP BY ALL),
risen AS (
  SELECT a.n, a.word, a.posts, CAST(7 * a.posts - coalesce(sum(b.posts), 0) AS BIGINT) AS rise
  FROM daily a LEFT JOIN daily b ON b.word = a.word AND b.n BETWEEN a.n - 7 AND a.n - 1
  GROUP BY a.n, a.word, a.posts),
best AS (SELECT *, row_number() OVER (PARTITION BY n ORDER BY rise DESC, word) AS rank FROM risen)
SELECT DATE '1970-01-01' + n AS day, CAST(rank AS INTEGER) AS rank, word, posts, rise FROM best WHERE rank <= 5
"""

# Calls and users of every hour and action.
STREAM_ACTIVITY_HOURLY_SQL = FEED_STATE + """
SELECT TIMESTAMP '1970-01-01' + to_hours(CAST(floor(ts / 3600000) AS INTEGER)) AS hour, act AS action,
       count(DISTINCT seq) AS calls, count(DISTINCT uid) AS users
FROM valid GROUP BY ALL
"""
