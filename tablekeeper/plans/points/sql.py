"""The ledger results in DuckDB's SQL, written for clarity rather than scale. The tests compare the two."""

BALANCE_DRIFT = """
WITH booked AS (
  SELECT customer_number, country_code,
    sum(left_points) FILTER (status = 'P' AND left_points > 0) AS pending,
    sum(left_points) FILTER (status = 'A' AND left_points > 0) AS active
  FROM point_ledger WHERE country_code IS NOT NULL GROUP BY ALL)
SELECT customer_number, country_code,
  CAST(coalesce(pending, 0) AS BIGINT) AS ledger_pending, CAST(coalesce(active, 0) AS BIGINT) AS ledger_active,
  pending_points AS profile_pending, active_points AS profile_active,
  coalesce(pending_points, 0) - ledger_pending AS pending_gap, coalesce(active_points, 0) - ledger_active AS active_gap,
  CASE WHEN p.customer_number IS NULL THEN 'no_profile' WHEN b.customer_number IS NULL THEN 'no_ledger'
       ELSE 'differs' END AS finding
FROM booked b FULL JOIN point_profiles p USING (customer_number, country_code)
WHERE pending_gap <> 0 OR active_gap <> 0"""

EXPIRED_POINTS = """
WITH losses AS (
  SELECT customer_number, country_code, count(*) AS expired_rows, CAST(sum(left_points) AS BIGINT) AS expired_points
  FROM point_ledger WHERE status = 'A' AND left_points > 0 AND expire_date < DATE '2021-03-20' GROUP BY ALL)
SELECT losses.*, coalesce(p.active_points >= expired_points, false) AS profile_updated,
  p.active_points - CASE WHEN profile_updated THEN expired_points ELSE 0 END AS active_points
FROM losses LEFT JOIN point_profiles p USING (customer_number, country_code)"""

LEDGER_AFTER_ARCHIVE = """
SELECT transaction_number, customer_number, left_points, expire_date,
  CASE WHEN left_points = 0 AND expire_date < DATE '2021-03-20'
         AND NOT EXISTS (FROM award_tracker WHERE point_status = 'P' AND point_trans_no = transaction_number)
       THEN 'history' ELSE 'live' END AS location
FROM point_ledger"""

LIABILITY = """
WITH outstanding AS (
  SELECT *, CAST(date_trunc('month', expire_date) AS DATE) AS expire_month FROM point_ledger
  WHERE status IN ('P', 'A') AND left_points > 0 AND coalesce(expire_date >= DATE '2021-03-20', true))
SELECT CAST(3 - grouping(country_code) - grouping(account_id) - grouping(expire_month) AS INT) AS depth,
  country_code, account_id, expire_month,
  CAST(coalesce(sum(left_points) FILTER (status = 'P'), 0) AS BIGINT) AS pending_points,
  CAST(coalesce(sum(left_points) FILTER (status = 'A'), 0) AS BIGINT) AS active_points,
  count(DISTINCT customer_number) AS customers,
    CAST((pending_points + active_points) * 0.01 AS DECIMAL(28,2)) AS liability
FROM outstanding GROUP BY ROLLUP (country_code, account_id, expire_month)"""

STATEMENTS = """
SELECT transaction_number, customer_number, country_code, row_number() OVER account AS line_no, in_date,
  coalesce(init_points, 0) AS points, CAST(sum(coalesce(init_points, 0)) OVER account AS BIGINT) AS running_points,
  CAST(CAST(in_date AS DATE) - CAST(lag(in_date) OVER account AS DATE) AS INT) AS days_since_previous
FROM point_ledger
WINDOW account AS (PARTITION BY customer_number, country_code ORDER BY in_date NULLS LAST, transaction_number)"""

REDEMPTION_ALLOCATION = """
WITH spans AS (
  SELECT *, sum(abs(init_points)) OVER (
      PARTITION BY customer_number, country_code, sign(init_points) ORDER BY transaction_number) AS high,
    high - abs(init_points) AS low,
    sum(greatest(init_points, 0)) OVER (PARTITION BY customer_number, country_code) AS credited
  FROM point_ledger WHERE status = 'A' AND init_points <> 0)
SELECT d.transaction_number AS debit_number, c.transaction_number AS credit_number, d.customer_number, d.country_code,
  c.account_id, CAST(least(d.high, c.high) - greatest(d.low, c.low) AS BIGINT) AS points
FROM spans d JOIN spans c
  ON c.customer_number = d.customer_number AND c.country_code IS NOT DISTINCT FROM d.country_code
  AND c.low < d.high AND d.low < c.high
WHERE d.init_points < 0 AND c.init_points > 0
UNION ALL
SELECT transaction_number, NULL, customer_number, country_code, NULL, CAST(high - greatest(low, credited) AS BIGINT)
FROM spans WHERE init_points < 0 AND high > credited"""
