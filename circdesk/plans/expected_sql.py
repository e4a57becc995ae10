"""The same results stated in plain SQL, as an independent check of the jobs.

Each constant is a DuckDB query over views named after the input tables
(activity_lines, checkout_log, catalog_items, ils_holds, hold_history,
item_type_groups, job_requests). Tests run them and compare with the Spark jobs of the same
name. ``HOLDS_TABLE_CTE`` states what a full load of the delivered lines
stores; the other statements build on it.
"""

# The stored holds: lines of Holds_activity_for_*.lst deliveries numbered by
# byte offset, split on '|', checked for width, numbers and batch date,
# clipped, and the first delivery of each (date_inserted, id) winning.
HOLDS_TABLE_CTE = """
numbered AS (
  SELECT file_name, delivered_at, line,
         row_number() OVER (PARTITION BY file_name, delivered_at ORDER BY byte_offset) AS id
  FROM activity_lines
  WHERE starts_with(file_name, 'Holds_activity_for_') AND ends_with(file_name, '.lst')
),
split AS (
  SELECT *,
         string_split(CASE WHEN ends_with(line, '|') THEN left(line, length(line) - 1) ELSE line END, '|') AS f,
         CASE WHEN regexp_full_match(substr(file_name, 20, 8), '[0-9]{8}')
              THEN TRY_CAST(substr(file_name, 20, 8) AS INTEGER) END AS date_inserted
  FROM numbered
),
checked AS (
  SELECT *,
         CASE WHEN len(f) <> 10 THEN 'arity'
              WHEN NOT (coalesce(regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL, false)
                    AND coalesce(regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL, false)
                    AND coalesce(regexp_full_match(f[7], '-?[0-9]+') AND TRY_CAST(f[7] AS INTEGER) IS NOT NULL, false)
                    AND coalesce(regexp_full_match(f[8], '-?[0-9]+') AND TRY_CAST(f[8] AS INTEGER) IS NOT NULL, false)
                    AND coalesce(regexp_full_match(f[9], '-?[0-9]+') AND TRY_CAST(f[9] AS INTEGER) IS NOT NULL, false))
                   THEN 'number'
              WHEN date_inserted IS NULL THEN 'required' END AS reject_reason
  FROM split
),
candidates AS (
  SELECT left(f[1], 6) AS pickup_library, left(f[2], 20) AS inactive_reason,
         TRY_CAST(f[3] AS INTEGER) AS date_inactive, TRY_CAST(f[4] AS INTEGER) AS date_hold_placed,
         left(f[5], 2) AS hold_type, left(f[6], 2) AS override,
         TRY_CAST(f[7] AS INTEGER) AS pickup_notices, TRY_CAST(f[8] AS INTEGER) AS date_notified,
         TRY_CAST(f[9] AS INTEGER) AS date_available, left(f[10], 20) AS item_type,
         date_inserted, CAST(id AS BIGINT) AS id, file_name, delivered_at,
         row_number() OVER (PARTITION BY date_inserted, id ORDER BY delivered_at, file_name) AS arrival
  FROM checked WHERE reject_reason IS NULL
),
holds AS (
  SELECT pickup_library, inactive_reason, date_inactive, date_hold_placed, hold_type, override,
         pickup_notices, date_notified, date_available, item_type, date_inserted, id
  FROM candidates WHERE arrival = 1
)
"""

LOAD_ACTIVITY_FILES_SQL = "WITH " + HOLDS_TABLE_CTE + " SELECT * FROM holds"

_H = "WITH " + HOLDS_TABLE_CTE

# ------------------------------------------------------------------ reports
HOLDS_BY_BRANCH_SQL = _H + """
SELECT pickup_library, inactive_reason, item_type, count(item_type) AS holds
FROM holds WHERE date_inactive BETWEEN 20220101 AND 20221231
GROUP BY ALL"""

_CHECKOUTS_2022 = """
SELECT {branch} AS branch, i.item_type, count(*) AS checkouts
FROM checkout_log c JOIN catalog_items i ON c.item_id = i.item_id
WHERE c.checkout_ts BETWEEN 20220101000000 AND {high}
GROUP BY ALL"""
CHECKOUTS_BY_BRANCH_SQL = _CHECKOUTS_2022.format(branch="c.branch", high=20221231000000)
CHECKOUTS_BY_BRANCH_WHOLE_DAY_SQL = _CHECKOUTS_2022.format(branch="c.branch", high=20221231235959)
CLIPPED_CHECKOUTS_BY_BRANCH_SQL = _CHECKOUTS_2022.format(branch="left(c.branch, 6)", high=20221231235959)

_YEARLY_SIDES = """,
f AS (SELECT CAST(date_inactive // 10000 AS INTEGER) AS year, item_type, count(*) AS filled
      FROM holds WHERE inactive_reason = 'FILLED' AND date_inactive > 0 GROUP BY ALL),
c AS (SELECT CAST(c.checkout_ts // 10000000000 AS INTEGER) AS year, left(i.item_type, 20) AS item_type,
             count(*) AS checkouts
      FROM checkout_log c JOIN catalog_items i ON c.item_id = i.item_id GROUP BY ALL),
j AS (SELECT coalesce(f.year, c.year) AS year, coalesce(f.item_type, c.item_type) AS item_type,
             coalesce(filled, 0) AS filled, coalesce(checkouts, 0) AS checkouts
      FROM f FULL OUTER JOIN c ON f.year = c.year AND f.item_type IS NOT DISTINCT FROM c.item_type)
"""

HOLD_SHARE_SQL = _H + _YEARLY_SIDES + """
SELECT year, item_type, false AS all_types, CAST(filled AS BIGINT) AS filled, CAST(checkouts AS BIGINT) AS checkouts,
       CASE WHEN checkouts = 0 THEN NULL ELSE filled / checkouts END AS share
FROM j
UNION ALL
SELECT year, NULL, true, CAST(sum(filled) AS BIGINT), CAST(sum(checkouts) AS BIGINT),
       CASE WHEN sum(checkouts) = 0 THEN NULL ELSE sum(filled) / sum(checkouts) END
FROM j GROUP BY year"""

def _hold_share_by_category_sql(category: str) -> str:
    """hold_share rolled up through item_type_groups.<category> (types matched after clipping)."""
    return _H + _YEARLY_SIDES + f""",
m AS (SELECT left(item_type, 20) AS item_type, min({category}) AS {category} FROM item_type_groups GROUP BY 1),
a AS (SELECT year, m.{category}, sum(filled) AS filled, sum(checkouts) AS checkouts
      FROM j LEFT JOIN m ON j.item_type = m.item_type GROUP BY ALL)
SELECT year, {category}, false AS all_{category}s, CAST(filled AS BIGINT) AS filled,
       CAST(checkouts AS BIGINT) AS checkouts, CASE WHEN checkouts = 0 THEN NULL ELSE filled / checkouts END AS share
FROM a
UNION ALL
SELECT year, NULL, true, CAST(sum(filled) AS BIGINT), CAST(sum(checkouts) AS BIGINT),
       CASE WHEN sum(checkouts) = 0 THEN NULL ELSE sum(filled) / sum(checkouts) END
FROM a GROUP BY year"""


HOLD_SHARE_BY_AUDIENCE_SQL = _hold_share_by_category_sql("audience")
HOLD_SHARE_BY_FORMAT_SQL = _hold_share_by_category_sql("format")

HOLD_SHARE_BY_BRANCH_SQL = _H + """,
f AS (SELECT CAST(date_inactive // 10000 AS INTEGER) AS year, pickup_library AS branch, count(*) AS filled
      FROM holds WHERE inactive_reason = 'FILLED' AND date_inactive > 0 GROUP BY ALL),
c AS (SELECT CAST(c.checkout_ts // 10000000000 AS INTEGER) AS year, left(c.branch, 6) AS branch, count(*) AS checkouts
      FROM checkout_log c JOIN catalog_items i ON c.item_id = i.item_id GROUP BY ALL)
SELECT coalesce(f.year, c.year) AS year, coalesce(f.branch, c.branch) AS branch,
       CAST(coalesce(filled, 0) AS BIGINT) AS filled, CAST(coalesce(checkouts, 0) AS BIGINT) AS checkouts,
       CASE WHEN coalesce(checkouts, 0) = 0 THEN NULL ELSE coalesce(filled, 0) / checkouts END AS share
FROM f FULL OUTER JOIN c ON f.year = c.year AND f.branch = c.branch"""

HOLDS_VS_CHECKOUTS_BY_BRANCH_SQL = _H + """,
f AS (SELECT pickup_library AS branch, item_type, count(*) AS filled FROM holds
      WHERE inactive_reason = 'FILLED' AND date_inactive BETWEEN 20220101 AND 20221231 GROUP BY ALL),
c AS (SELECT left(c.branch, 6) AS branch, left(i.item_type, 20) AS item_type, count(*) AS checkouts
      FROM checkout_log c JOIN catalog_items i ON c.item_id = i.item_id
      WHERE c.checkout_ts BETWEEN 20220101000000 AND 20221231235959 GROUP BY ALL)
SELECT coalesce(f.branch, c.branch) AS branch, coalesce(f.item_type, c.item_type) AS item_type,
       CAST(coalesce(filled, 0) AS BIGINT) AS filled, CAST(coalesce(checkouts, 0) AS BIGINT) AS checkouts,
       CASE WHEN coalesce(checkouts, 0) = 0 THEN NULL ELSE coalesce(filled, 0) / checkouts END AS share
FROM f FULL OUTER JOIN c ON f.branch = c.branch AND f.item_type IS NOT DISTINCT FROM c.item_type"""

BRANCH_YEAR_SUMMARY_SQL = _H + """,
h AS (SELECT CAST(date_inactive // 10000 AS INTEGER) AS year, pickup_library AS branch, count(*) AS holds,
             count(*) FILTER (WHERE inactive_reason = 'FILLED') AS filled
      FROM holds WHERE date_inactive > 0 GROUP BY ALL),
c AS (SELECT CAST(checkout_ts // 10000000000 AS INTEGER) AS year, left(branch, 6) AS branch, count(*) AS checkouts
      FROM checkout_log GROUP BY ALL)
SELECT coalesce(h.year, c.year) AS year, coalesce(h.branch, c.branch) AS branch,
       CAST(coalesce(holds, 0) AS BIGINT) AS holds, CAST(coalesce(filled, 0) AS BIGINT) AS filled,
       CAST(coalesce(checkouts, 0) AS BIGINT) AS checkouts
FROM h FULL OUTER JOIN c ON h.year = c.year AND h.branch = c.branch"""

TURNOVER_SQL = """
WITH copies AS (SELECT item_type, count(*) AS copies FROM catalog_items GROUP BY ALL),
circ AS (SELECT i.item_type, count(*) AS checkouts
         FROM checkout_log c JOIN catalog_items i ON c.item_id = i.item_id
         WHERE c.checkout_ts BETWEEN 20220101000000 AND 20221231235959 GROUP BY ALL)
SELECT copies.item_type, CAST(copies AS BIGINT) AS copies, CAST(coalesce(checkouts, 0) AS BIGINT) AS checkouts,
       coalesce(checkouts, 0) / copies AS turnover
FROM copies LEFT JOIN circ ON copies.item_type IS NOT DISTINCT FROM circ.item_type"""

TURNOVER_BY_AUDIENCE_SQL = """
WITH mapped AS (SELECT i.item_id, g.audience, g.format
                FROM catalog_items i LEFT JOIN item_type_groups g ON i.item_type = g.item_type),
copies AS (SELECT audience, format, count(*) AS copies FROM mapped GROUP BY ALL),
circ AS (SELECT m.audience, m.format, count(*) AS checkouts
         FROM checkout_log c JOIN mapped m ON c.item_id = m.item_id
         WHERE c.checkout_ts BETWEEN 20220101000000 AND 20221231235959 GROUP BY ALL)
SELECT copies.audience, copies.format, CAST(copies AS BIGINT) AS copies,
       CAST(coalesce(checkouts, 0) AS BIGINT) AS checkouts, coalesce(checkouts, 0) / copies AS turnover
FROM copies LEFT JOIN circ ON copies.audience IS NOT DISTINCT FROM circ.audience
                          AND copies.format IS NOT DISTINCT FROM circ.format"""

YEARLY_HOLD_BACKFILL_SQL = _H + """
SELECT CAST(date_inactive // 10000 AS INTEGER) AS year, pickup_library, inactive_reason, item_type,
       count(item_type) AS holds
FROM holds WHERE date_inactive > 0 AND date_inactive % 10000 BETWEEN 101 AND 1231
GROUP BY ALL"""

_RANGES = """
parsed AS (
  SELECT request_id, flag,
         trim(CASE WHEN position(',' IN arg) > 0 THEN split_part(arg, ',', 1) ELSE arg END) AS s,
         CASE WHEN position(',' IN arg) > 0 THEN trim(substr(arg, position(',' IN arg) + 1)) END AS e
  FROM job_requests WHERE flag IN ('-r', '-c')
),
ranges AS (
  SELECT request_id, flag,
         CASE WHEN regexp_full_match(s, '[0-9]{8}') THEN CAST(s AS INTEGER) END AS start_key,
         CASE WHEN regexp_full_match(e, '[0-9]{8}') THEN CAST(e AS INTEGER) END AS end_key
  FROM parsed
)"""

PARSE_REPORT_RANGES_SQL = "WITH " + _RANGES + """
SELECT request_id, flag, start_key, end_key, coalesce(start_key <= end_key, false) AS valid FROM ranges"""

REPORT_BY_RANGES_SQL = _H + "," + _RANGES + """
SELECT r.request_id, r.start_key, r.end_key, pickup_library, inactive_reason, item_type, count(item_type) AS holds
FROM holds JOIN ranges r ON date_inactive BETWEEN r.start_key AND r.end_key
WHERE r.flag = '-r'
GROUP BY ALL"""

VALIDATE_MILESTONES_SQL = """
SELECT request_id, arg,
       CASE WHEN length(regexp_replace(arg, '[^0-9]', '', 'g')) = 8
            THEN CAST(regexp_replace(arg, '[^0-9]', '', 'g') AS INTEGER) END AS milestone,
       length(regexp_replace(arg, '[^0-9]', '', 'g')) = 8 AS valid
FROM job_requests WHERE flag = '-p'"""

# ---------------------------------------------------------------- hold views
_DAY = "CASE WHEN {k} BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST({k} AS VARCHAR), '%Y%m%d') AS DATE) END"


def _day(col: str) -> str:
    return _DAY.format(k=col)


DECODE_DATES_SQL = _H + f"""
SELECT date_inserted, id, {_day('date_inactive')} AS date_inactive, {_day('date_hold_placed')} AS date_hold_placed,
       {_day('date_notified')} AS date_notified, {_day('date_available')} AS date_available,
       {_day('date_inserted')} AS batch_date
FROM holds"""

_TEXT = (
    "CASE WHEN {k} BETWEEN 10000000 AND 99999999 THEN substr(CAST({k} AS VARCHAR), 1, 4) || '-' || "
    "substr(CAST({k} AS VARCHAR), 5, 2) || '-' || substr(CAST({k} AS VARCHAR), 7, 2) END"
)

FORMAT_DAY_KEYS_SQL = _H + f"""
SELECT date_inserted, id, {_TEXT.format(k='date_inactive')} AS inactive_text,
       {_TEXT.format(k='date_hold_placed')} AS placed_text, {_TEXT.format(k='date_available')} AS available_text
FROM holds"""

WAIT_DAYS_CTE = f""",
waits AS (
  SELECT *, datediff('day', {_day('date_hold_placed')}, {_day('date_available')}) AS wait
  FROM holds
  WHERE inactive_reason = 'FILLED' AND {_day('date_hold_placed')} IS NOT NULL AND {_day('date_available')} IS NOT NULL
)"""

HOLD_WAIT_DAYS_SQL = _H + WAIT_DAYS_CTE + """
SELECT pickup_library, item_type, count(*) AS holds, avg(wait) AS avg_wait, CAST(max(wait) AS INTEGER) AS max_wait,
       count(*) FILTER (WHERE wait < 0) AS negative
FROM waits GROUP BY ALL"""

HOLD_OUTCOMES_BY_MONTH_SQL = _H + """,
m AS (SELECT CAST(date_inactive // 100 AS INTEGER) AS month, inactive_reason, count(*) AS holds
      FROM holds WHERE date_inactive > 0 GROUP BY ALL)
SELECT month, inactive_reason, holds, holds / sum(holds) OVER (PARTITION BY month) AS share FROM m"""

PICKUP_NOTICE_DISTRIBUTION_SQL = _H + """
SELECT inactive_reason, pickup_notices, count(*) AS holds, count(*) FILTER (WHERE date_notified > 0) AS notified,
       count(*) FILTER (WHERE date_available > 0) AS available
FROM holds GROUP BY ALL"""

HOLD_TYPE_OVERRIDE_MIX_SQL = _H + """
SELECT CAST(date_inactive // 10000 AS INTEGER) AS year, pickup_library, hold_type, override, count(*) AS holds,
       count(*) FILTER (WHERE inactive_reason = 'FILLED') AS filled
FROM holds WHERE date_inactive > 0 GROUP BY ALL"""

PARTITION_INVENTORY_SQL = _H + """
SELECT date_inserted, count(*) AS rows, min(date_inactive) AS min_inactive, max(date_inactive) AS max_inactive,
       count(*) FILTER (WHERE inactive_reason = 'FILLED') AS filled, max(id) AS max_id
FROM holds GROUP BY ALL"""

REPEATED_HOLDS_ACROSS_BATCHES_SQL = _H + """
SELECT pickup_library, inactive_reason, date_inactive, date_hold_placed, hold_type, override, pickup_notices,
       date_notified, date_available, item_type, count(*) AS copies, count(DISTINCT date_inserted) AS batches
FROM holds GROUP BY ALL HAVING count(*) >= 2"""

INVALID_DAY_KEYS_SQL = _H + f""",
flagged AS (
  SELECT date_inserted, id,
         list_filter([CASE WHEN {_day('date_inactive')} IS NULL THEN 'date_inactive' END,
                      CASE WHEN {_day('date_hold_placed')} IS NULL THEN 'date_hold_placed' END,
                      CASE WHEN {_day('date_notified')} IS NULL AND date_notified <> 0 THEN 'date_notified' END,
                      CASE WHEN {_day('date_available')} IS NULL AND date_available <> 0 THEN 'date_available' END],
                     lambda x: x IS NOT NULL) AS bad_columns,
         coalesce({_day('date_hold_placed')} IS NOT NULL AND {_day('date_inactive')} IS NOT NULL
                  AND date_hold_placed > date_inactive, false) AS placed_after_inactive
  FROM holds
)
SELECT * FROM flagged WHERE len(bad_columns) > 0 OR placed_after_inactive"""

UNMAPPED_ITEM_TYPES_SQL = _H + """,
types AS (
  SELECT item_type, sum(h) AS hold_rows, sum(c) AS catalog_rows FROM (
    SELECT item_type, 1 AS h, 0 AS c FROM holds WHERE item_type IS NOT NULL
    UNION ALL SELECT item_type, 0, 1 FROM catalog_items WHERE item_type IS NOT NULL) GROUP BY item_type
),
near AS (SELECT upper(trim(item_type)) AS norm, min(item_type) AS near FROM item_type_groups GROUP BY 1)
SELECT t.item_type, CAST(hold_rows AS BIGINT) AS hold_rows, CAST(catalog_rows AS BIGINT) AS catalog_rows, near.near
FROM types t LEFT JOIN near ON upper(trim(t.item_type)) = near.norm
WHERE NOT EXISTS (SELECT 1 FROM item_type_groups g WHERE left(g.item_type, 20) = t.item_type)"""

PURGE_COUNT_SQL = _H + """
SELECT CAST(20220630 AS INTEGER) AS milestone, count(*) AS rows, count(DISTINCT date_inserted) AS batches
FROM holds WHERE date_inserted <= 20220630"""

# --------------------------------------------------------- delivered files
_DELIVERIES = """
deliveries AS (
  SELECT file_name, delivered_at, count(*) AS lines,
         starts_with(file_name, 'Holds_activity_for_') AND ends_with(file_name, '.lst') AS named,
         CASE WHEN regexp_full_match(substr(file_name, 20, 8), '[0-9]{8}')
              THEN CAST(substr(file_name, 20, 8) AS INTEGER) END AS batch_date
  FROM activity_lines GROUP BY file_name, delivered_at
)"""

SKIPPED_LANDING_FILES_SQL = "WITH " + _DELIVERIES + """
SELECT file_name, delivered_at, CASE WHEN NOT named THEN 'name' ELSE 'date' END AS reason, lines
FROM deliveries WHERE NOT named OR batch_date IS NULL"""

LATE_DELIVERIES_SQL = "WITH " + _DELIVERIES + """,
dated AS (
  SELECT *, CAST(floor((epoch(delivered_at)
                        - epoch(CAST(CAST(try_strptime(CAST(batch_date AS VARCHAR), '%Y%m%d') AS DATE) AS TIMESTAMP))) / 86400)
                 AS INTEGER) AS lag_days,
         CAST(row_number() OVER (PARTITION BY file_name ORDER BY delivered_at) AS INTEGER) AS delivery_no
  FROM deliveries
  WHERE named AND batch_date IS NOT NULL AND try_strptime(CAST(batch_date AS VARCHAR), '%Y%m%d') IS NOT NULL
)
SELECT file_name, delivered_at, batch_date, lag_days, delivery_no, lines FROM dated
WHERE lag_days > 2 OR delivery_no > 1"""

REDELIVERED_LINE_CHANGES_SQL = _H + """,
won AS (SELECT date_inserted, id, file_name AS w_file, delivered_at AS w_at FROM candidates WHERE arrival = 1),
seq AS (
  SELECT c.*,
         lag(line) OVER (PARTITION BY file_name, id ORDER BY delivered_at) AS earlier_line,
         min(line) OVER (PARTITION BY file_name, id ORDER BY delivered_at
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lo,
         max(line) OVER (PARTITION BY file_name, id ORDER BY delivered_at
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hi
  FROM checked c
)
SELECT s.file_name, s.delivered_at, s.id, s.earlier_line, s.line,
       CASE WHEN s.reject_reason IS NOT NULL THEN 'rejected'
            WHEN w.w_file = s.file_name AND w.w_at = s.delivered_at THEN 'inserted'
            ELSE 'ignored' END AS outcome
FROM seq s LEFT JOIN won w ON w.date_inserted = s.date_inserted AND w.id = s.id
WHERE s.lo IS NOT NULL AND (s.lo <> s.line OR s.hi <> s.line)"""

BRANCH_PREFIX_COLLISIONS_SQL = """
WITH hold_codes AS (
  SELECT string_split(CASE WHEN ends_with(line, '|') THEN left(line, length(line) - 1) ELSE line END, '|') AS f
  FROM activity_lines
  WHERE starts_with(file_name, 'Holds_activity_for_') AND ends_with(file_name, '.lst')
),
codes AS (
  SELECT code, sum(h) AS hold_lines, sum(c) AS checkouts FROM (
    SELECT f[1] AS code, 1 AS h, 0 AS c FROM hold_codes WHERE len(f) = 10
    UNION ALL SELECT branch, 0, 1 FROM checkout_log) GROUP BY code
)
SELECT left(code, 6) AS clipped, list_sort(list(code)) AS codes, CAST(sum(hold_lines) AS BIGINT) AS hold_lines,
       CAST(sum(checkouts) AS BIGINT) AS checkouts
FROM codes GROUP BY 1 HAVING count(*) >= 2"""

# ------------------------------------------------------- checkouts, catalog
CHECKOUTS_PER_DAY_SQL = """
SELECT branch, checkout_ts // 1000000 AS day, count(*) AS checkouts, count(DISTINCT item_id) AS distinct_items
FROM checkout_log GROUP BY ALL"""

CHECKOUTS_BY_HOUR_SQL = """
SELECT branch, CAST((checkout_ts // 10000) % 100 AS INTEGER) AS hour, count(*) AS checkouts,
       count(*) FILTER (WHERE checkout_ts % 1000000 = 0) AS at_midnight
FROM checkout_log GROUP BY ALL"""

TOP_ITEMS_BY_CHECKOUTS_SQL = """
WITH counts AS (SELECT branch, item_id, count(*) AS checkouts FROM checkout_log WHERE item_id IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY branch ORDER BY checkouts DESC) AS INTEGER) AS rank FROM counts),
types AS (SELECT item_id, min(item_type) AS item_type FROM catalog_items GROUP BY item_id)
SELECT r.branch, r.item_id, r.checkouts, r.rank, t.item_type
FROM ranked r LEFT JOIN types t ON r.item_id = t.item_id WHERE r.rank <= 10"""

MONTHLY_CHECKOUTS_BY_TYPE_SQL = """
SELECT c.checkout_ts // 100000000 AS month, i.item_type, count(*) AS checkouts
FROM checkout_log c JOIN catalog_items i ON c.item_id = i.item_id GROUP BY ALL"""

UNKNOWN_ITEM_CHECKOUTS_SQL = """
WITH missing AS (
  SELECT * FROM checkout_log c
  WHERE c.item_id IS NULL OR NOT EXISTS (SELECT 1 FROM catalog_items i WHERE i.item_id = c.item_id)
)
SELECT branch, checkout_ts // 100000000 AS month, count(*) FILTER (WHERE item_id IS NULL) AS null_ids,
       count(*) FILTER (WHERE item_id IS NOT NULL) AS unknown_ids, count(DISTINCT item_id) AS distinct_unknown
FROM missing GROUP BY ALL"""

CATALOG_DUPLICATE_IDS_SQL = """
WITH d AS (SELECT item_id, count(*) AS listings, list_sort(list(DISTINCT item_type) FILTER (WHERE item_type IS NOT NULL)) AS types
           FROM catalog_items GROUP BY item_id HAVING count(*) >= 2)
SELECT d.item_id, d.listings, coalesce(d.types, []) AS types,
       (SELECT count(*) FROM checkout_log c WHERE c.item_id = d.item_id) AS checkouts
FROM d"""

DUPLICATE_CHECKOUT_ROWS_SQL = """
WITH g AS (SELECT checkout_ts, branch, item_id, count(*) AS n FROM checkout_log GROUP BY ALL HAVING count(*) >= 2)
SELECT branch, checkout_ts // 100000000 AS month, count(*) AS repeated_groups, CAST(sum(n - 1) AS BIGINT) AS extra_rows
FROM g GROUP BY ALL"""

# ------------------------------------------------------------------ extract
_EXTRACT_COLS = """pickup_library, inactive_reason, date_inactive, date_hold_placed, hold_type, override,
       pickup_notices, date_notified, date_available, i.item_type"""

DAILY_EXTRACT_SQL = f"""
SELECT {_EXTRACT_COLS} FROM ils_holds h JOIN catalog_items i ON h.item_id = i.item_id
WHERE inactive_reason = 'FILLED' AND date_inactive < 20230101
UNION ALL
SELECT {_EXTRACT_COLS} FROM ils_holds h JOIN catalog_items i ON h.item_id = i.item_id
WHERE date_inactive < 20221003"""

DAILY_EXTRACT_NO_OVERLAP_SQL = f"""
SELECT {_EXTRACT_COLS} FROM ils_holds h JOIN catalog_items i ON h.item_id = i.item_id
WHERE (inactive_reason = 'FILLED' AND date_inactive < 20230101) OR date_inactive < 20221003"""

LOOKUP_ITEM_TYPE_SQL = f"""
SELECT {_EXTRACT_COLS} FROM ils_holds h JOIN catalog_items i ON h.item_id = i.item_id"""

EXTRACT_OVERLAP_COUNT_SQL = """
SELECT CAST(20230101 AS INTEGER) AS as_of,
       count(*) FILTER (WHERE inactive_reason = 'FILLED' AND date_inactive < 20230101) AS filled_leg,
       count(*) FILTER (WHERE date_inactive < 20221003) AS aged_leg,
       count(*) FILTER (WHERE inactive_reason = 'FILLED' AND date_inactive < 20230101 AND date_inactive < 20221003)
         AS in_both
FROM ils_holds h JOIN catalog_items i ON h.item_id = i.item_id"""

UNMATCHED_HOLD_ITEMS_SQL = """
SELECT item_id, count(*) AS holds, count(*) FILTER (WHERE inactive_reason IS NULL) AS open_holds
FROM ils_holds h
WHERE h.item_id IS NULL OR NOT EXISTS (SELECT 1 FROM catalog_items i WHERE i.item_id = h.item_id)
GROUP BY item_id"""

# -------------------------------------------------------------------- loads
LOAD_AUDIT_SQL = _H + """,
per_delivery AS (
  SELECT file_name, delivered_at, any_value(date_inserted) AS date_inserted, count(*) AS lines,
         count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected
  FROM checked GROUP BY file_name, delivered_at
),
won AS (SELECT file_name, delivered_at, count(*) AS inserted FROM candidates WHERE arrival = 1 GROUP BY ALL)
SELECT p.file_name, p.delivered_at, p.date_inserted, p.lines, coalesce(w.inserted, 0) AS inserted,
       p.lines - coalesce(w.inserted, 0) - p.rejected AS ignored, p.rejected
FROM per_delivery p LEFT JOIN won w ON p.file_name = w.file_name AND p.delivered_at = w.delivered_at"""

QUARANTINE_REJECTS_SQL = _H + """
SELECT file_name, delivered_at, CAST(id AS BIGINT) AS id, line, reject_reason FROM checked
WHERE reject_reason IS NOT NULL"""

LOAD_NEW_DELIVERIES_SQL = _H + """,
first_at AS (SELECT date_inserted, id, min(delivered_at) AS at FROM candidates GROUP BY ALL)
SELECT h.* FROM holds h JOIN first_at f USING (date_inserted, id)
WHERE f.at >= TIMESTAMPTZ '2023-01-01 00:00:00+00'"""

ARCHIVE_RAW_LINES_SQL = """
WITH numbered AS (
  SELECT file_name, delivered_at, line,
         row_number() OVER (PARTITION BY file_name, delivered_at ORDER BY byte_offset) AS id
  FROM activity_lines
  WHERE starts_with(file_name, 'Holds_activity_for_') AND ends_with(file_name, '.lst')
),
versions AS (
  SELECT file_name, delivered_at, list(line ORDER BY id) AS content FROM numbered GROUP BY ALL
),
first_seen AS (
  SELECT file_name, delivered_at,
         min(delivered_at) OVER (PARTITION BY file_name, content) AS archived_at
  FROM versions
)
SELECT n.file_name, n.delivered_at AS archived_at, CAST(n.id AS BIGINT) AS id, n.line
FROM numbered n JOIN first_seen f USING (file_name, delivered_at)
WHERE f.delivered_at = f.archived_at"""

PURGE_BATCHES_SQL = _H + " SELECT * FROM holds WHERE date_inserted <= 20220630"

CHECKOUTS_BY_RANGES_SQL = "WITH " + _RANGES + """
SELECT r.request_id, r.start_key, r.end_key, c.branch, i.item_type, count(*) AS checkouts
FROM checkout_log c JOIN catalog_items i ON c.item_id = i.item_id
JOIN ranges r ON c.checkout_ts BETWEEN CAST(r.start_key AS BIGINT) * 1000000 AND CAST(r.end_key AS BIGINT) * 1000000
WHERE r.flag = '-c'
GROUP BY ALL"""

# The extract as the loader stores it, without line numbers (their order is free):
# lines with an empty number are rejected, text is clipped, null text becomes ''.
EXTRACT_AND_LOAD_CONTENT_SQL = """
WITH e AS (""" + DAILY_EXTRACT_SQL + """)
SELECT left(coalesce(pickup_library, ''), 6) AS pickup_library, left(coalesce(inactive_reason, ''), 20) AS inactive_reason,
       date_inactive, date_hold_placed, left(coalesce(hold_type, ''), 2) AS hold_type,
       left(coalesce(override, ''), 2) AS override, pickup_notices, date_notified, date_available,
       left(coalesce(item_type, ''), 20) AS item_type, CAST(20230101 AS INTEGER) AS date_inserted
FROM e
WHERE date_inactive IS NOT NULL AND date_hold_placed IS NOT NULL AND pickup_notices IS NOT NULL
  AND date_notified IS NOT NULL AND date_available IS NOT NULL"""

HOLD_FILL_RATE_SQL = _H + """
SELECT CAST(date_inactive // 10000 AS INTEGER) AS year, pickup_library, count(*) AS ended,
       count(*) FILTER (WHERE inactive_reason = 'FILLED') AS filled,
       count(*) FILTER (WHERE inactive_reason = 'EXPIRED') AS expired,
       count(*) FILTER (WHERE starts_with(inactive_reason, 'CANCELLED')) AS cancelled,
       count(*) FILTER (WHERE inactive_reason = 'FILLED') / count(*) AS fill_rate
FROM holds WHERE date_inactive > 0 GROUP BY ALL"""

# Staff purges in request order: each removes what is left at or below its
# milestone, so what it removes depends on the largest earlier milestone.
PURGE_REQUESTS_RUN_SQL = _H + """,
req AS (
  SELECT request_id, requested_at,
         CASE WHEN length(regexp_replace(arg, '[^0-9]', '', 'g')) = 8
              THEN CAST(regexp_replace(arg, '[^0-9]', '', 'g') AS INTEGER) END AS milestone
  FROM job_requests WHERE flag = '-p'
),
ordered AS (
  SELECT *, max(milestone) OVER (ORDER BY requested_at, request_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_max,
            max(milestone) OVER (ORDER BY requested_at, request_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto_max
  FROM req
),
counted AS (
  SELECT o.*,
         (SELECT count(*) FROM holds h WHERE h.date_inserted <= o.milestone
            AND (o.before_max IS NULL OR h.date_inserted > o.before_max)) AS removed_here,
         (SELECT count(*) FROM holds h WHERE o.upto_max IS NULL OR h.date_inserted > o.upto_max) AS left_after
  FROM ordered o
)
SELECT request_id, milestone,
       CASE WHEN milestone IS NULL THEN 'invalid' WHEN removed_here = 0 THEN 'empty' ELSE 'purged' END AS status,
       CASE WHEN milestone IS NULL THEN 0 ELSE removed_here END AS removed,
       left_after AS remaining
FROM counted"""

RUN_REPORT_REQUESTS_SQL = _H + "," + _RANGES + """,
hold_reports AS (
  SELECT r.request_id, pickup_library, inactive_reason, item_type, count(item_type) AS n
  FROM holds JOIN ranges r ON date_inactive BETWEEN r.start_key AND r.end_key
  WHERE r.flag = '-r' GROUP BY ALL
),
checkout_reports AS (
  SELECT r.request_id, c.branch, i.item_type, count(*) AS n
  FROM checkout_log c JOIN catalog_items i ON c.item_id = i.item_id
  JOIN ranges r ON c.checkout_ts BETWEEN CAST(r.start_key AS BIGINT) * 1000000 AND CAST(r.end_key AS BIGINT) * 1000000
  WHERE r.flag = '-c' GROUP BY ALL
),
sizes AS (
  SELECT request_id, count(*) AS groups, sum(n) AS total FROM (
    SELECT request_id, n FROM hold_reports UNION ALL SELECT request_id, n FROM checkout_reports) GROUP BY request_id
)
SELECT r.request_id, r.flag,
       CASE WHEN r.start_key IS NOT NULL AND r.end_key IS NOT NULL THEN r.start_key END AS start_key,
       CASE WHEN r.start_key IS NOT NULL AND r.end_key IS NOT NULL THEN r.end_key END AS end_key,
       CASE WHEN r.start_key IS NOT NULL AND r.end_key IS NOT NULL THEN 'ok' ELSE 'invalid' END AS status,
       CAST(coalesce(s.groups, 0) AS BIGINT) AS groups, CAST(coalesce(s.total, 0) AS BIGINT) AS total
FROM ranges r LEFT JOIN sizes s USING (request_id)"""

# One load per UTC arrival day: a delivery's lines are inserted when its
# delivery won the key, rejected when they fail a check, ignored otherwise.
REPLAY_DAILY_LOADS_SQL = _H + """,
won AS (SELECT file_name, delivered_at, count(*) AS inserted FROM candidates WHERE arrival = 1 GROUP BY ALL),
per_delivery AS (
  SELECT c.file_name, c.delivered_at, count(*) AS lines, count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected
  FROM checked c GROUP BY ALL
),
per_day AS (
  SELECT CAST(timezone('UTC', p.delivered_at) AS DATE) AS run_date, count(*) AS deliveries,
         sum(coalesce(w.inserted, 0)) AS inserted,
         sum(p.lines - coalesce(w.inserted, 0) - p.rejected) AS ignored, sum(p.rejected) AS rejected
  FROM per_delivery p LEFT JOIN won w USING (file_name, delivered_at) GROUP BY 1
),
days AS (SELECT DISTINCT CAST(timezone('UTC', delivered_at) AS DATE) AS run_date FROM activity_lines),
all_days AS (
  SELECT run_date, coalesce(deliveries, 0) AS deliveries, coalesce(inserted, 0) AS inserted,
         coalesce(ignored, 0) AS ignored, coalesce(rejected, 0) AS rejected
  FROM days LEFT JOIN per_day USING (run_date)
)
SELECT run_date, deliveries, CAST(inserted AS BIGINT) AS inserted, CAST(ignored AS BIGINT) AS ignored,
       CAST(rejected AS BIGINT) AS rejected,
       CAST(sum(inserted) OVER (ORDER BY run_date) AS BIGINT) AS table_rows
FROM all_days"""

# Heavy hitters are counted exactly, so the cut at 0.5% of checkouts with an item id is exact.
HEAVY_HITTER_ITEMS_SQL = """
WITH n AS (SELECT count(*) AS total FROM checkout_log WHERE item_id IS NOT NULL)
SELECT item_id, count(*) AS checkouts, count(*) / any_value(n.total) AS share
FROM checkout_log, n WHERE item_id IS NOT NULL
GROUP BY item_id HAVING count(*) >= 0.005 * any_value(n.total)"""

UNDO_PURGE_SQL = _H + " SELECT * FROM holds WHERE date_inserted > 20210630"

MISSING_BATCHES_SQL = """
WITH days AS (
  SELECT DISTINCT CAST(try_strptime(substr(file_name, 20, 8), '%Y%m%d') AS DATE) AS day FROM activity_lines
  WHERE file_name LIKE 'Holds\\_activity\\_for\\_%.lst' ESCAPE '\\' AND regexp_full_match(substr(file_name, 20, 8), '[0-9]{8}')),
gaps AS (SELECT day, lead(day) OVER (ORDER BY day) AS next FROM days WHERE day IS NOT NULL)
SELECT CAST(strftime(day + 1, '%Y%m%d') AS INTEGER) AS first_missing,
       CAST(strftime(next - 1, '%Y%m%d') AS INTEGER) AS last_missing, CAST(next - day - 1 AS INTEGER) AS days
FROM gaps WHERE next - day > 1"""

LOAD_CORRECTIONS_SQL = _H + """,
latest AS (
  SELECT *, row_number() OVER (PARTITION BY date_inserted, id ORDER BY delivered_at DESC, file_name DESC) AS age
  FROM candidates
)
SELECT * EXCLUDE (file_name, delivered_at, arrival, age) FROM latest WHERE age = 1"""


RESTORE_TABLE_AS_OF_SQL = _H + f""",
purges AS (
  SELECT milestone, requested_at FROM ({VALIDATE_MILESTONES_SQL}) JOIN job_requests USING (request_id)
  WHERE valid AND requested_at <= TIMESTAMPTZ '2024-01-08 15:20:00+00'
)
SELECT * EXCLUDE (file_name, delivered_at, arrival) FROM candidates c
WHERE delivered_at <= TIMESTAMPTZ '2024-01-08 15:20:00+00'
  AND NOT EXISTS (SELECT 1 FROM purges p WHERE p.milestone >= c.date_inserted AND p.requested_at >= c.delivered_at)
QUALIFY row_number() OVER (PARTITION BY date_inserted, id ORDER BY delivered_at, file_name) = 1"""

KEEP_REPORT_COUNTS_SQL = f"""
SELECT date_inactive, pickup_library, inactive_reason, item_type, count(*) AS holds
FROM ({LOAD_CORRECTIONS_SQL}) WHERE date_inserted > 20210630 GROUP BY ALL"""


def _real_day(key: str) -> str:
    """A day key as a date, null unless it has eight digits and is in the calendar."""
    return f"CASE WHEN {key} >= 10000000 THEN CAST(try_strptime(CAST({key} AS VARCHAR), '%Y%m%d') AS DATE) END"


_PICKUPS = f"""
filled AS (
  SELECT *, {_real_day('date_available')} AS ready FROM hold_history WHERE inactive_reason = 'FILLED'
),
visits AS (SELECT *, {_real_day('checkout_ts // 1000000')} AS day FROM checkout_log),
pickups AS (
  SELECT h.hold_id, h.item_id, h.pickup_library, h.date_available, min(v.checkout_ts) AS checkout_ts,
         CAST(min(v.day) - any_value(h.ready) AS INTEGER) AS pickup_days
  FROM filled h LEFT JOIN visits v
    ON v.item_id = h.item_id AND v.branch = h.pickup_library AND v.day BETWEEN h.ready AND h.ready + 7
  GROUP BY ALL
)"""

HOLD_CHECKOUT_MATCH_SQL = "WITH " + _PICKUPS + " SELECT * FROM pickups"

CHECKOUTS_FROM_HOLDS_SQL = "WITH " + _PICKUPS + """,
copies AS (
  SELECT left(item_type, 20) AS item_type, false AS all_types, count(*) AS copies FROM catalog_items GROUP BY ALL
  UNION ALL SELECT NULL, true, count(*) FROM catalog_items
),
typed AS (
  SELECT CAST(c.checkout_ts // 10000000000 AS INTEGER) AS year, left(i.item_type, 20) AS item_type,
         EXISTS (SELECT 1 FROM pickups p WHERE p.checkout_ts = c.checkout_ts AND p.item_id = c.item_id
                 AND p.pickup_library = c.branch) AS held
  FROM checkout_log c JOIN catalog_items i USING (item_id)
),
counted AS (
  SELECT year, item_type, false AS all_types, count(*) AS checkouts, count(*) FILTER (held) AS from_holds
  FROM typed GROUP BY ALL
  UNION ALL SELECT year, NULL, true, count(*), count(*) FILTER (held) FROM typed GROUP BY year
)
SELECT n.*, c.copies, from_holds / checkouts AS share, checkouts / copies AS turnover
FROM counted n JOIN copies c ON n.all_types = c.all_types AND n.item_type IS NOT DISTINCT FROM c.item_type"""

HOLD_ITEM_MOVES_SQL = "WITH " + _PICKUPS + """,
moves AS (
  SELECT date_available // 10000 AS year, pickup_library AS to_branch,
         (SELECT branch FROM checkout_log c
          WHERE c.item_id = h.item_id AND c.checkout_ts < CAST(h.date_available AS BIGINT) * 1000000
          ORDER BY c.checkout_ts DESC, branch LIMIT 1) AS from_branch
  FROM filled h WHERE ready IS NOT NULL
)
SELECT year, from_branch, to_branch, count(*) AS holds FROM moves GROUP BY ALL"""

HOLD_SHELF_LOAD_SQL = f"""
WITH shelved AS (
  SELECT pickup_library, date_available AS a, date_inactive AS b FROM hold_history
  WHERE {_real_day('date_available')} IS NOT NULL AND {_real_day('date_inactive')} IS NOT NULL
    AND date_available <= date_inactive
),
days AS (SELECT pickup_library, a AS day FROM shelved UNION SELECT pickup_library, b FROM shelved)
SELECT d.pickup_library, d.day, count(*) FILTER (s.a = d.day) AS arrived, count(*) FILTER (s.b = d.day) AS removed,
       count(*) FILTER (s.b > d.day) AS on_shelf
FROM days d JOIN shelved s ON s.pickup_library = d.pickup_library AND s.a <= d.day GROUP BY ALL"""

# A hold is gone for a request when an earlier purge reached its batch.
SERVE_REQUEST_QUEUE_SQL = _H + """,
parsed AS (
  SELECT request_id, flag, requested_at,
         CASE WHEN flag = '-p' AND length(regexp_replace(arg, '[^0-9]', '', 'g')) = 8
              THEN CAST(regexp_replace(arg, '[^0-9]', '', 'g') AS INTEGER) END AS milestone,
         CASE WHEN flag <> '-p' THEN regexp_extract(arg, '^ *([0-9]{8}) *, *([0-9]{8}) *$', ['a', 'b']) END AS span
  FROM job_requests
),
queue AS (
  SELECT *, TRY_CAST(span.a AS INTEGER) AS a, TRY_CAST(span.b AS INTEGER) AS b,
         coalesce(max(milestone) OVER (ORDER BY requested_at, request_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1) AS before,
         coalesce(max(milestone) OVER (ORDER BY requested_at, request_id), -1) AS upto
  FROM parsed
),
groups AS (
  SELECT request_id, count(item_type) AS n FROM queue JOIN holds ON date_inactive BETWEEN a AND b AND date_inserted > before
  WHERE flag = '-r' GROUP BY request_id, pickup_library, inactive_reason, item_type
  UNION ALL
  SELECT request_id, count(*) FROM queue
  JOIN checkout_log c ON checkout_ts BETWEEN CAST(a AS BIGINT) * 1000000 AND CAST(b AS BIGINT) * 1000000
  JOIN catalog_items i USING (item_id) WHERE flag = '-c' GROUP BY request_id, branch, item_type
),
served AS (
  SELECT q.*, (SELECT count(*) FROM groups g WHERE g.request_id = q.request_id) AS groups,
         (SELECT coalesce(sum(n), 0) FROM groups g WHERE g.request_id = q.request_id) AS reported,
         (SELECT count(*) FROM holds h WHERE h.date_inserted > q.before AND h.date_inserted <= q.milestone) AS removed,
         (SELECT count(*) FROM holds h WHERE h.date_inserted > q.upto) AS table_rows
  FROM queue q
)
SELECT request_id, flag, groups, reported + removed AS total, table_rows,
       CASE WHEN milestone IS NULL AND b IS NULL THEN 'invalid'
            WHEN flag = '-p' AND removed = 0 THEN 'empty' ELSE 'ok' END AS status
FROM served"""

# Every day that a hold waited is a row, so peaks are plain counts.
HOLD_QUEUE_PEAKS_SQL = f"""
WITH waits AS (
  SELECT item_id, {_real_day("date_hold_placed")} AS placed,
         {_real_day("CASE WHEN coalesce(date_available, 0) = 0 THEN date_inactive ELSE date_available END")} AS done
  FROM hold_history WHERE item_id IS NOT NULL
),
kept AS (SELECT item_id, placed, done FROM waits WHERE done > placed),
days AS (
  SELECT item_id, day, count(*) AS waiting
  FROM (SELECT item_id, unnest(generate_series(placed, done - 1, INTERVAL 1 DAY)) AS day FROM kept) GROUP BY ALL
),
peaks AS (SELECT item_id, max(waiting) AS peak FROM days GROUP BY item_id)
SELECT item_id, (SELECT count(*) FROM kept k WHERE k.item_id = p.item_id) AS holds, sum(waiting) AS waiting_days, peak,
       CAST(strftime(min(day) FILTER (WHERE waiting = peak), '%Y%m%d') AS INTEGER) AS peak_from,
       count(*) FILTER (WHERE waiting = peak) AS peak_days
FROM peaks p JOIN days USING (item_id) GROUP BY item_id, peak"""
