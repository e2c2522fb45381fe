"""DuckDB statements of the jobs about users and their posts."""

from cellfeed.plans.cell_sql import STORE
from cellfeed.plans.feed_sql import FEED_STATE

# Users by the week of their first call, and how many of them are active in each later week.
USER_RETENTION_WEEKLY_SQL = FEED_STATE + """,
acts AS (SELECT DISTINCT uid, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week FROM valid),
firsts AS (SELECT uid, min(week) AS cohort FROM acts GROUP BY uid),
sizes AS (SELECT cohort, count(*) AS users FROM firsts GROUP BY cohort),
calendar AS (SELECT cohort, users, CAST(unnest(generate_series(CAST(cohort AS TIMESTAMP),
               (SELECT CAST(max(week) AS TIMESTAMP) FROM acts), INTERVAL 7 DAY)) AS DATE) AS week FROM sizes)
SELECT c.cohort, c.week, c.users,
       (SELECT count(*) FROM acts a JOIN firsts f USING (uid) WHERE f.cohort = c.cohort AND a.week = c.week) AS active
FROM calendar c
"""

# The ten best posts for each search text by BM25.
POST_SEARCH_SQL = FEED_STATE + r""",
docs AS (SELECT author, ts, content,
                list_transform(regexp_extract_all(content, '[\p{L}\p{M}\p{N}]+'), lambda w: lower(w)) AS ws FROM posts),
size AS (SELECT count(*) AS n, avg(len(ws)) AS a FROM docs),
asked AS (SELECT DISTINCT q AS query, lower(unnest(regexp_extract_all(q, '[\p{L}\p{M}\p{N}]+'))) AS word
          FROM (SELECT unnest(['ka', 'Lo, ru', 'mi vo mi']) AS q)),
freq AS (SELECT word, count(*) AS d FROM (SELECT DISTINCT author, ts, unnest(ws) AS word FROM docs) GROUP BY word),
hits AS (SELECT query, author, ts, content, d, len(ws) AS w, len(list_filter(ws, lambda x: x = word)) AS t
         FROM docs JOIN asked ON list_contains(ws, word) JOIN freq USING (word)),
scored AS (SELECT query, author, ts, content,
                  round(sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * t / (t + 0.3 + 0.9 * w / a)), 6) AS score
           FROM hits, size GROUP BY ALL)
SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY score DESC, ts DESC, author) AS INTEGER) AS rank,
       author, ts, content, score
FROM scored QUALIFY rank <= 10
"""

# Profile cells, posts, followees and fans of every user whose profile a delete call names.
USER_DATA_EXPORT_SQL = f"""
WITH cells AS ({STORE} SELECT * FROM store WHERE tbl = 'profile'),
p AS ({FEED_STATE} SELECT author, ts, content FROM posts),
e AS ({FEED_STATE} SELECT DISTINCT l.follower, l.author, v.ts FROM live l JOIN valid v ON v.seq = l.last_seq),
users AS (SELECT DISTINCT row_key AS usr FROM cell_deletes WHERE tbl = 'profile')
SELECT usr, 'profile' AS part, family || ':' || qualifier AS name, ts, value FROM cells JOIN users ON row_key = usr
UNION ALL SELECT usr, 'post', author || '_' || ts, ts, content FROM p JOIN users ON author = usr
UNION ALL SELECT usr, 'followee', author, ts, NULL FROM e JOIN users ON follower = usr
UNION ALL SELECT usr, 'fan', follower, ts, NULL FROM e JOIN users ON author = usr
"""
