"""The promotion results in DuckDB's SQL, written for clarity rather than scale. The tests compare the two."""

ARCHIVE_CANDIDATES = (
    "SELECT * FROM promo_items SEMI JOIN retired_codes USING (promotion_code)"
)

ARCHIVE_SCHEDULE = f"""
SELECT *, (place - 1) // 200000 + 1 AS run_no, (place - 1) % 200000 // 500 + 1 AS batch_no
FROM (SELECT transaction_number,
  row_number() OVER (ORDER BY transaction_number) AS place FROM ({ARCHIVE_CANDIDATES}))"""

TABLES_AFTER_ARCHIVE = f"""
SELECT CASE WHEN batch_no IS NULL THEN 'live' ELSE 'history' END AS location, promo_items.*, batch_no
FROM promo_items LEFT JOIN (FROM ({ARCHIVE_SCHEDULE}) WHERE run_no = 1) USING (transaction_number)
UNION ALL
SELECT 'history', *, NULL FROM promo_items_history"""

NUMBERS_AFTER_ARCHIVE = f"""
SELECT transaction_number, count(*) FILTER (location = 'live') AS live_rows,
  count(*) FILTER (location = 'history') AS history_rows
FROM ({TABLES_AFTER_ARCHIVE}) GROUP BY 1"""

DRAIN_LOG = f"""
WITH batches AS (
  SELECT run_no, batch_no, count(*) AS moved_rows,
    min(transaction_number) AS first_number, max(transaction_number) AS last_number
  FROM ({ARCHIVE_SCHEDULE}) GROUP BY 1, 2)
SELECT *, CAST(sum(moved_rows) OVER () - sum(moved_rows) OVER so_far AS BIGINT) AS remaining,
  CAST((SELECT count(*) FROM promo_items_history) + sum(moved_rows) OVER so_far AS BIGINT) AS history_rows
FROM batches WINDOW so_far AS (ORDER BY run_no, batch_no)"""

ARCHIVE_BACKLOG = """
SELECT count(*) AS matched_pairs, count(DISTINCT transaction_number) AS candidate_rows,
  count(DISTINCT promotion_code) AS candidate_codes, least(candidate_rows, 200000) AS rows_next_run,
  (rows_next_run + 499) // 500 AS batches_next_run, (candidate_rows + 199999) // 200000 AS runs_needed
FROM promo_items JOIN retired_codes USING (promotion_code)"""

RESTORE_PLAN = """
SELECT *, count(*) OVER (PARTITION BY transaction_number) AS history_rows,
  CASE WHEN transaction_number IN (SELECT transaction_number FROM promo_items) THEN 'conflict' ELSE 'restored' END
    AS action
FROM promo_items_history ANTI JOIN retired_codes USING (promotion_code)
WHERE promotion_code IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY transaction_number ORDER BY in_date DESC, promotion_code, item_number, discount_amount, payload) = 1"""

COMPACTED_HISTORY = """
SELECT *, count(*) OVER (PARTITION BY transaction_number) AS versions
FROM (
  SELECT *, coalesce(strftime(in_date, '%Y-%m'), 'unknown') AS entry_month, count(*) AS copies
  FROM promo_items_history GROUP BY ALL)"""

ARCHIVE_AUDIT = """
WITH codes AS (
  SELECT promotion_code FROM promo_items UNION SELECT promotion_code FROM promo_items_history UNION FROM retired_codes),
compared AS (
  SELECT *, transaction_number IN (SELECT transaction_number FROM promo_items_history) AS in_both,
    transaction_number IN (SELECT transaction_number FROM (FROM promo_items INTERSECT FROM promo_items_history)) AS same
  FROM promo_items),
live AS (
  SELECT promotion_code AS code, count(*) AS n, count(*) FILTER (in_both) AS in_both,
    count(*) FILTER (in_both AND NOT same) AS differing, sum(discount_amount) AS discount
  FROM compared GROUP BY 1),
archived AS (
  SELECT promotion_code AS code, count(*) AS n, count(DISTINCT transaction_number) AS numbers,
    sum(discount_amount) AS discount
  FROM promo_items_history GROUP BY 1)
SELECT promotion_code, coalesce(promotion_code IN (FROM retired_codes), false) AS retired,
  coalesce(live.n, 0) AS live_rows, coalesce(archived.n, 0) AS history_rows, coalesce(numbers, 0) AS history_numbers,
  coalesce(in_both, 0) AS also_in_history, coalesce(differing, 0) AS differing,
  CAST(coalesce(live.discount, 0) AS DECIMAL(28,2)) AS live_discount,
  CAST(coalesce(archived.discount, 0) AS DECIMAL(28,2)) AS history_discount
FROM codes
LEFT JOIN live ON live.code IS NOT DISTINCT FROM promotion_code
LEFT JOIN archived ON archived.code IS NOT DISTINCT FROM promotion_code"""
