"""The membership results in DuckDB's SQL, written for clarity rather than scale. The tests compare the two."""

PROGRAMME_MEMBERSHIPS = (
    "SELECT * FROM memberships WHERE status = 'A' AND country_code = 'USB'"
)

CURRENT_MEMBERSHIPS = f"""
{PROGRAMME_MEMBERSHIPS} AND TIMESTAMP '2021-03-20 06:00:00' BETWEEN start_date AND expiration_date"""

LATEST_MEMBERSHIPS = """
SELECT customer_number, country_code, status, enrolled_date, start_date, expiration_date,
  count(*) OVER (PARTITION BY customer_number, country_code) AS source_rows
FROM memberships
QUALIFY row_number() OVER (
  PARTITION BY customer_number, country_code ORDER BY enrolled_date DESC, start_date DESC, expiration_date DESC,
    status) = 1"""

MERGED_PERIODS = """
WITH terms AS (
  SELECT DISTINCT customer_number, country_code, start_date, expiration_date
  FROM memberships WHERE status = 'A' AND start_date <= expiration_date),
breaks AS (
  SELECT *, start_date > max(expiration_date) OVER (
    PARTITION BY customer_number, country_code ORDER BY start_date, expiration_date
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS after_gap
  FROM terms),
islands AS (
  SELECT *, count(*) FILTER (after_gap) OVER (
    PARTITION BY customer_number, country_code ORDER BY start_date, expiration_date) AS island
  FROM breaks)
SELECT customer_number, country_code, min(start_date) AS period_start, max(expiration_date) AS period_end,
  count(*) AS terms,
  CAST(CAST(period_start AS DATE)
    - CAST(lag(period_end) OVER (PARTITION BY customer_number, country_code ORDER BY island) AS DATE) AS INT)
      AS lapse_days
FROM islands GROUP BY customer_number, country_code, island"""

DAILY_MEMBERS = """
WITH runs AS (
  SELECT unnest(generate_series(TIMESTAMP '2020-09-01 06:00:00', TIMESTAMP '2021-03-20 06:00:00', INTERVAL 1 DAY))
    AS run),
standing AS (
  SELECT run, country_code, customer_number,
    count(*) FILTER (status = 'A' AND run BETWEEN start_date AND expiration_date) > 0 AS today,
    count(*) FILTER (status = 'A' AND run - INTERVAL 1 DAY BETWEEN start_date AND expiration_date) > 0 AS yesterday
  FROM runs, memberships WHERE country_code IS NOT NULL GROUP BY ALL)
SELECT CAST(run AS DATE) AS run_date, country_code, count(*) FILTER (today) AS members,
  count(*) FILTER (today AND NOT yesterday) AS gained, count(*) FILTER (yesterday AND NOT today) AS lost
FROM standing GROUP BY ALL"""

MEMBERSHIP_AT_PURCHASE = f"""
WITH periods AS ({PROGRAMME_MEMBERSHIPS} AND start_date <= expiration_date)
SELECT invoice_number, i.customer_number, invoice_date,
  CASE WHEN invoice_date BETWEEN start_date AND expiration_date THEN 'member'
       WHEN expiration_date < invoice_date THEN 'lapsed' ELSE 'none' END AS standing,
  start_date, expiration_date
FROM invoices i LEFT JOIN periods p ON p.customer_number = i.customer_number AND start_date <= invoice_date
QUALIFY row_number() OVER (
  PARTITION BY invoice_number ORDER BY standing = 'member' DESC, expiration_date DESC, start_date DESC) = 1"""

COHORT_SPEND = """
WITH members AS (
  SELECT customer_number, min(enrolled_date) AS enrolled, CAST(date_trunc('month', enrolled) AS DATE) AS cohort_month,
    customer_number IN (SELECT customer_number FROM award_tracker WHERE point_status IN ('P', 'A')) AS awarded
  FROM memberships WHERE country_code = 'USB' AND enrolled_date IS NOT NULL GROUP BY 1),
sized AS (SELECT *, count(*) OVER (PARTITION BY cohort_month, awarded) AS cohort_size FROM members)
SELECT cohort_month, awarded, CAST(date_diff('month', cohort_month, CAST(invoice_date AS DATE)) AS INT) AS month_no,
  cohort_size, count(DISTINCT customer_number) AS buyers, CAST(sum(invoice_amount) AS DECIMAL(28,2)) AS spend,
  buyers / cohort_size AS retention
FROM sized JOIN (SELECT DISTINCT * FROM invoices) USING (customer_number)
WHERE invoice_amount > 0 AND coalesce(rma_number, 0) = 0 AND invoice_date >= enrolled
GROUP BY 1, 2, 3, 4"""
