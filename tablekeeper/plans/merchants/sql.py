"""DuckDB reference queries for testing the merchant reports, written for clarity rather than scale."""

MERCHANT_INVOICES = """
SELECT DISTINCT merchant_id, invoices.*, CAST(invoice_date AS DATE) AS invoice_day
FROM invoices JOIN contacts USING (customer_number) WHERE merchant_id IS NOT NULL"""

ROLLING_SPEND = f"""
WITH buyers AS (
  SELECT merchant_id, invoice_day, customer_number, count(*) AS n, sum(invoice_amount) AS total
  FROM ({MERCHANT_INVOICES}) WHERE invoice_date IS NOT NULL AND invoice_amount IS NOT NULL GROUP BY ALL)
SELECT merchant_id, invoice_day, CAST(sum(n) AS BIGINT) AS invoices, CAST(sum(total) AS DECIMAL(28,2)) AS spend,
  CAST(sum(sum(total)) OVER (PARTITION BY merchant_id ORDER BY invoice_day RANGE INTERVAL 29 DAY PRECEDING)
    AS DECIMAL(28,2)) AS spend_30_days,
  first(customer_number ORDER BY total DESC, customer_number) AS top_customer
FROM buyers GROUP BY 1, 2"""

_NEIGHBOURS = """
neighbours AS (
  SELECT DISTINCT a.merchant_id, b.merchant_id AS other
  FROM contacts a JOIN contacts b USING (customer_number) WHERE a.merchant_id <> b.merchant_id)"""

LINKED_GROUPS = f"""
WITH RECURSIVE {_NEIGHBOURS},
reach AS (
  SELECT merchant_id, merchant_id AS origin FROM contacts WHERE merchant_id IS NOT NULL
  UNION
  SELECT other, origin FROM reach JOIN neighbours USING (merchant_id) WHERE origin < other),
grouped AS (SELECT merchant_id, min(origin) AS group_id FROM reach GROUP BY 1),
sizes AS (
  SELECT group_id, count(DISTINCT merchant_id) AS group_merchants, count(DISTINCT customer_number) AS group_customers,
    count(DISTINCT merchant_id)
      FILTER (merchant_id IN (SELECT merchant_id FROM award_tracker WHERE point_status IN ('P', 'A'))) AS group_awards
  FROM grouped JOIN contacts USING (merchant_id) GROUP BY 1)
SELECT * FROM grouped JOIN sizes USING (group_id)"""

REVOCATION_DISTANCE = f"""
WITH RECURSIVE {_NEIGHBOURS},
reach (merchant_id, hops, nearest_source) USING KEY (merchant_id) AS (
  SELECT DISTINCT merchant_id, 0, merchant_id FROM award_tracker
  WHERE merchant_id IS NOT NULL AND point_status = 'E' AND contains(memo, 'Cust Not Qualify')
  UNION ALL
  SELECT other, min(hops) + 1, min(nearest_source) FROM reach JOIN neighbours USING (merchant_id)
  WHERE other NOT IN (SELECT merchant_id FROM recurring.reach) GROUP BY other)
SELECT * FROM reach"""
