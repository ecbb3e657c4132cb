"""DuckDB SQL equivalents of the daily run previews. Tests compare their results with the PySpark versions."""

from tablekeeper.plans.merchants.sql import MERCHANT_INVOICES
from tablekeeper.plans.rewards.sql import (
    AFTER_GRANTING,
    AFTER_SETTLING,
    ELIGIBILITY,
    IN_CAMPAIGN,
    MERCHANT_STARTS,
    NOW,
    SIGN_UPS,
)

CAMPAIGN_ACCOUNTS = f"SELECT * FROM customers WHERE entered_date {IN_CAMPAIGN}"

MERCHANT_SIGN_UPS = f"""
SELECT customer_number, merchant_id, min(enrolled_date) AS enrolled_date, entered_date
FROM ({SIGN_UPS}) JOIN contacts USING (customer_number) WHERE merchant_id IS NOT NULL GROUP BY ALL"""

UNTRACKED_SIGN_UPS = f"""
SELECT customer_number, min(enrolled_date) AS enrolled_date, entered_date
FROM ({SIGN_UPS}) ANTI JOIN award_tracker USING (customer_number) GROUP BY ALL"""

PARTICIPATING_CONTACTS = f"""
SELECT DISTINCT merchant_id, customer_number, since FROM ({MERCHANT_STARTS}) JOIN contacts USING (merchant_id)"""

RECENT_INVOICES = """
SELECT invoice_number AS qualify_invoice_number, customer_number, invoice_amount, invoice_date, so_number,
  count(*) AS copies
FROM invoices WHERE DATE '2021-03-20' - CAST(invoice_date AS DATE) <= 1 GROUP BY ALL"""

CANDIDATE_MERCHANTS = f"""
WITH enrolled AS (
  SELECT merchant_id, min(enrolled_date) AS since FROM ({SIGN_UPS}) JOIN contacts USING (customer_number)
  WHERE enrolled_date >= DATE '2021-02-18' GROUP BY 1)
SELECT merchant_id, since, CAST(sum(invoice_amount) AS DECIMAL(28,2)) AS spend,
  CAST(greatest(500 - spend, 0) AS DECIMAL(28,2)) AS short_of
FROM enrolled JOIN ({MERCHANT_INVOICES}) USING (merchant_id)
WHERE invoice_day >= DATE '2021-03-19' AND invoice_amount IS NOT NULL GROUP BY 1, 2"""

AWARDS_WAITING_FOR_POINTS = f"{AFTER_GRANTING} SELECT * EXCLUDE (row_id) FROM chosen"

LEDGER_AFTER_GRANTS = f"""{AFTER_GRANTING}
SELECT * FROM point_ledger UNION ALL BY NAME
SELECT * EXCLUDE (row_id), '' AS item_number, 0 AS combo_id, 0 AS qty, 0 AS steps, {NOW} AS so_date,
  {NOW} AS last_edit_date, 'Courtesyjob' AS last_edit_user
FROM grants"""

PENDING_AWARDS_BY_WAIT = """
SELECT CAST(active_date - DATE '2021-03-20' AS INT) AS days_to_wait, count(*) AS awards
FROM award_tracker WHERE point_status = 'P' GROUP BY 1"""

AWARDS_DUE = "SELECT * FROM award_tracker WHERE point_status = 'P' AND active_date = DATE '2021-03-20'"

ELIGIBILITY_OF_DUE = f"""
WITH customers AS (SELECT customer_number, count(*) AS due_awards FROM ({AWARDS_DUE}) GROUP BY 1)
SELECT customers.*, valid_member, kept_invoice, eligible FROM customers JOIN ({ELIGIBILITY}) USING (customer_number)"""

SPENDABLE_BALANCES = """
SELECT customer_number, CAST(sum(left_points) AS BIGINT) AS active_balance
FROM point_ledger WHERE country_code = 'USB' AND status = 'A' AND left_points > 0 GROUP BY 1"""

LATEST_BONUSES = """
SELECT customer_number, max(transaction_number) AS last_award_number
FROM point_ledger WHERE country_code = 'USB' AND event_type = 'CourtesyPoint' GROUP BY 1"""

SETTLEMENT_OUTCOMES = f"""{AFTER_SETTLING}
SELECT eligible, ledger_updated, profile_updated, point_status, message, count(*) AS awards FROM turns GROUP BY ALL"""

TRACKER_AFTER_SETTLEMENT = f"{AFTER_SETTLING} SELECT * FROM settled_tracker"
