"""DuckDB statements of the cell store jobs over ``cell_puts``, ``cell_deletes`` and
``table_families``, following the store rules literally: reject undeclared families, drop
puts older than a later delete of their row or column, keep the highest-seq put per version,
then each family's newest versions."""

_STORE_TEMPLATE = """
WITH puts AS (SELECT DISTINCT * FROM cell_puts WHERE {put_filter}),
dels AS (SELECT * FROM cell_deletes WHERE {del_filter}),
acc AS (SELECT p.* FROM puts p JOIN table_families f ON p.tbl = f.tbl AND p.family = f.family),
surv AS (
  SELECT a.* FROM acc a
  WHERE NOT EXISTS (SELECT 1 FROM dels d WHERE d.kind = 'row' AND d.tbl = a.tbl
                    AND d.row_key = a.row_key AND d.seq > a.seq)
    AND NOT EXISTS (SELECT 1 FROM dels d WHERE d.kind = 'column' AND d.tbl = a.tbl
                    AND d.row_key = a.row_key AND d.family = a.family
                    AND d.qualifier = a.qualifier AND d.seq > a.seq)),
win AS (SELECT tbl, row_key, family, qualifier, ts, arg_max(value, seq) AS value
        FROM surv GROUP BY ALL),
ranked AS (SELECT w.*, f.max_versions,
                  row_number() OVER (PARTITION BY w.tbl, w.row_key, w.family, w.qualifier
                                     ORDER BY w.ts DESC) AS version
           FROM win w JOIN table_families f ON w.tbl = f.tbl AND w.family = f.family),
store AS (SELECT tbl, row_key, family, qualifier, ts, value, version FROM ranked
          WHERE version <= max_versions)
"""

STORE = _STORE_TEMPLATE.format(put_filter="true", del_filter="true")

_MEDIAN_PUT = "(SELECT median(seq) FROM (SELECT DISTINCT seq FROM cell_puts))"

_CELLS = "SELECT tbl, row_key, family, qualifier, ts, value FROM store"

# Every retained cell.
CELL_TABLE_LOAD_SQL = STORE + _CELLS

# Families of the tables that are left after dropping goods, and what they hold.
CELL_TABLE_DROP_SQL = STORE + """
SELECT f.tbl, f.family, f.max_versions, count(DISTINCT s.row_key) AS rows, count(s.row_key) AS cells
FROM table_families f LEFT JOIN store s ON s.tbl = f.tbl AND s.family = f.family
WHERE f.tbl <> 'goods' GROUP BY ALL
"""

# Newest version of every column.
CELL_SCAN_SQL = STORE + _CELLS + " WHERE version = 1"

# Newest station cells with keys in ['10001', '10010').
CELL_RANGE_SCAN_SQL = STORE + _CELLS + (" WHERE version = 1 AND tbl = 'station'"
                                        " AND row_key >= '10001' AND row_key < '10010'")

# Newest cells of rows named by delete calls.
CELL_GET_ROW_SQL = STORE + _CELLS + (" WHERE version = 1 AND (tbl, row_key) IN"
                                     " (SELECT (tbl, row_key) FROM cell_deletes)")

# Newest value of columns named by column deletes.
CELL_GET_COLUMN_SQL = STORE + _CELLS + (
    " WHERE version = 1 AND (tbl, row_key, family, qualifier) IN"
    " (SELECT (tbl, row_key, family, qualifier) FROM cell_deletes WHERE kind = 'column')")

# Every retained version of rows named by delete calls.
CELL_GET_VERSIONS_SQL = STORE + """
SELECT tbl, row_key, family, qualifier, ts, value, CAST(version AS INTEGER) AS version FROM store
WHERE (tbl, row_key) IN (SELECT (tbl, row_key) FROM cell_deletes)
"""

# Retained cells at exactly a put's (tbl, row_key, ts).
CELL_GET_AT_SQL = STORE + _CELLS + """
WHERE (tbl, row_key, ts) IN (SELECT (p.tbl, p.row_key, p.ts) FROM cell_puts p
                             JOIN table_families f ON p.tbl = f.tbl AND p.family = f.family)
"""

# Newest profile:meta cells.
CELL_FAMILY_FILTER_SQL = STORE + """
SELECT row_key, qualifier, ts, value FROM store
WHERE version = 1 AND tbl = 'profile' AND family = 'meta'
"""

# Retained versions of goods info:name and info:color.
CELL_COPY_COLUMNS_SQL = STORE + """
SELECT row_key, family, qualifier, ts, value FROM store
WHERE tbl = 'goods' AND family = 'info' AND qualifier IN ('name', 'color')
"""

# Newest versions of the raw put log, by declared limit or one.
CELL_RETAIN_VERSIONS_SQL = """
WITH win AS (SELECT tbl, row_key, family, qualifier, ts, arg_max(value, seq) AS value
             FROM cell_puts GROUP BY ALL),
r AS (SELECT w.*, coalesce(f.max_versions, 1) AS lim,
             row_number() OVER (PARTITION BY w.tbl, w.row_key, w.family, w.qualifier
                                ORDER BY w.ts DESC) AS rank
      FROM win w LEFT JOIN table_families f ON w.tbl = f.tbl AND w.family = f.family)
SELECT tbl, row_key, family, qualifier, ts, value, CAST(rank AS INTEGER) AS rank FROM r
WHERE rank <= lim
"""

# The store after all puts: equal to merging the later half into the earlier half's store.
CELL_UPSERT_SQL = _STORE_TEMPLATE.format(
    put_filter="true", del_filter=f"seq <= {_MEDIAN_PUT}") + _CELLS

_UNLIMITED = """
WITH win AS (SELECT p.tbl, p.row_key, p.family, p.qualifier, p.ts, arg_max(p.value, p.seq) AS value
             FROM cell_puts p JOIN table_families f ON p.tbl = f.tbl AND p.family = f.family
             GROUP BY ALL)
"""

# All accepted versions less rows named by row deletes.
CELL_DELETE_ROWS_SQL = _UNLIMITED + """
SELECT * FROM win WHERE (tbl, row_key) NOT IN
  (SELECT (tbl, row_key) FROM cell_deletes WHERE kind = 'row')
"""

# All accepted versions less columns named by column deletes.
CELL_DELETE_COLUMNS_SQL = _UNLIMITED + """
SELECT * FROM win WHERE (tbl, row_key, family, qualifier) NOT IN
  (SELECT (tbl, row_key, family, qualifier) FROM cell_deletes WHERE kind = 'column')
"""

# Newest cells per request, requests numbered by seq.
CELL_MULTI_GET_SQL = STORE + """
, req AS (SELECT row_number() OVER (ORDER BY seq) AS position, tbl, row_key FROM cell_deletes)
SELECT req.position, s.tbl, s.row_key, s.family, s.qualifier, s.ts, s.value
FROM req JOIN store s ON s.tbl = req.tbl AND s.row_key = req.row_key AND s.version = 1
"""

# Newest cells of keys containing 'g00-000001', any case.
CELL_KEY_CONTAINS_SQL = STORE + _CELLS + (
    " WHERE version = 1 AND contains(lower(row_key), lower('G00-000001'))")

# The store from the calls up to the median put.
CELL_TABLE_AS_OF_SEQ_SQL = _STORE_TEMPLATE.format(
    put_filter=f"seq <= {_MEDIAN_PUT}", del_filter=f"seq <= {_MEDIAN_PUT}") + _CELLS

# Newest station readings as doubles.
STATION_READINGS_WIDE_SQL = STORE + r"""
, s AS (SELECT row_key, qualifier, ts,
               CASE WHEN regexp_matches(trim(value), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                    THEN TRY_CAST(trim(value) AS DOUBLE) END AS v
        FROM store WHERE version = 1 AND tbl = 'station' AND family = 'info'
          AND qualifier IN ('pm', 'noise', 'temp', 'humidity'))
SELECT row_key, max(v) FILTER (WHERE qualifier = 'pm') AS pm,
       max(v) FILTER (WHERE qualifier = 'noise') AS noise,
       max(v) FILTER (WHERE qualifier = 'temp') AS temp,
       max(v) FILTER (WHERE qualifier = 'humidity') AS humidity, max(ts) AS updated_ts
FROM s GROUP BY row_key
"""

# Rows, versions and bytes per table column.
CELL_COLUMN_CENSUS_SQL = STORE + """
SELECT tbl, family, qualifier, count(DISTINCT row_key) AS rows, count(*) AS versions,
       CAST(sum(octet_length(encode(value))) AS BIGINT) AS bytes
FROM store GROUP BY ALL
"""

STATION_READINGS_DAILY_SQL = r"""
WITH readings AS (
    SELECT row_key, qualifier, ts, trim(arg_max(value, seq), ' ') AS value
    FROM cell_puts WHERE tbl = 'station' AND family = 'info' GROUP BY ALL),
numbers AS (
    SELECT row_key, qualifier, CAST(epoch_ms(ts) AS DATE) AS day,
           CASE WHEN regexp_full_match(value, '-?[0-9]+([.][0-9]+)?') THEN CAST(value AS DOUBLE) END AS number
    FROM readings)
SELECT row_key, qualifier, day, count(number) AS readings, count(*) - count(number) AS rejected,
       min(number) AS low, max(number) AS high, avg(number) AS mean
FROM numbers GROUP BY ALL
"""

# Newest version of every column within March 2026.
CELL_SCAN_TIME_RANGE_SQL = STORE + """
SELECT tbl, row_key, family, qualifier, max(ts) AS ts, arg_max(value, ts) AS value
FROM store WHERE ts >= 1772323200000 AND ts < 1775001600000 GROUP BY ALL
"""

_EARLIER = _STORE_TEMPLATE.format(put_filter=f"seq <= floor({_MEDIAN_PUT})", del_filter=f"seq <= floor({_MEDIAN_PUT})")

# Cells that differ between the store of the calls up to the median put and the store of all calls.
CELL_TABLE_UPDATE_SQL = f"""
SELECT tbl, row_key, family, qualifier, ts, o.value AS old_value, n.value AS new_value
FROM ({_EARLIER} {_CELLS}) o FULL JOIN ({STORE} {_CELLS}) n USING (tbl, row_key, family, qualifier, ts)
WHERE o.value IS DISTINCT FROM n.value
"""

# Runs of successive numeric pm readings above 50.
STATION_ALERT_EPISODES_SQL = r"""
WITH r AS (SELECT row_key, ts, trim(arg_max(value, seq), ' ') AS v FROM cell_puts
           WHERE tbl = 'station' AND family = 'info' AND qualifier = 'pm' GROUP BY row_key, ts),
n AS (SELECT row_key, ts, CAST(v AS DOUBLE) AS v FROM r WHERE regexp_full_match(v, '-?[0-9]+([.][0-9]+)?')),
g AS (SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY ts)
                - row_number() OVER (PARTITION BY row_key, v > 50 ORDER BY ts) AS run FROM n)
SELECT row_key, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings, max(v) AS peak, avg(v) AS mean
FROM g WHERE v > 50 GROUP BY row_key, run
"""
