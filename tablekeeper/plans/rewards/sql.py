"""The rewards results in DuckDB's SQL, written for clarity rather than scale. The tests compare the two."""

from tablekeeper.plans.members.sql import CURRENT_MEMBERSHIPS, PROGRAMME_MEMBERSHIPS
from tablekeeper.plans.merchants.sql import MERCHANT_INVOICES

NOW = "TIMESTAMP '2021-03-20 06:00:00'"
IN_CAMPAIGN = "BETWEEN TIMESTAMP '2021-02-15' AND TIMESTAMP '2021-03-15'"
PENDING_AWARD = "event_type = 'CourtesyPoint' AND country_code = 'USB' AND status = 'P'"

_TRACKER_ORDER = """
  merchant_id, entered_date, enrolled_date, qualify_invoice_number, invoice_date, so_number, country_code,
  point_status, active_date, point_trans_no, memo, in_date, in_user, last_edit_date, last_edit_user"""
_CUSTOMERS_WITH_UNRETURNED_PURCHASES = "SELECT customer_number FROM invoices WHERE coalesce(rma_number, 0) = 0 AND customer_number IS NOT NULL"

SIGN_UPS = f"""
SELECT customer_number, entered_date, enrolled_date
FROM ({PROGRAMME_MEMBERSHIPS}) JOIN customers USING (customer_number)
WHERE enrolled_date {IN_CAMPAIGN} AND entered_date {IN_CAMPAIGN}"""

MERCHANT_STARTS = f"""
SELECT merchant_id, min(enrolled_date) AS since
FROM ({SIGN_UPS}) JOIN contacts USING (customer_number) WHERE merchant_id IS NOT NULL GROUP BY 1"""

QUALIFIED = f"""
WITH circle AS (
  SELECT other.customer_number, merchant_id, entered_date, enrolled_date
  FROM ({SIGN_UPS}) ANTI JOIN award_tracker USING (customer_number)
  JOIN contacts USING (customer_number) JOIN contacts other USING (merchant_id)),
recent AS (
  FROM circle JOIN invoices USING (customer_number)
  WHERE enrolled_date >= DATE '2021-02-18' AND invoice_date >= DATE '2021-03-19'),
nominations AS (
  SELECT min(invoice_number) AS invoice_number FROM recent GROUP BY merchant_id HAVING sum(invoice_amount) > 500)
SELECT customer_number, winner.merchant_id, open.entered_date, open.enrolled_date,
  invoice_number AS qualify_invoice_number, invoice_date, so_number
FROM (FROM circle ANTI JOIN award_tracker USING (merchant_id)) open
JOIN (FROM recent JOIN nominations USING (invoice_number)) winner USING (customer_number)"""

MERCHANTS_OVER_THRESHOLD = f"""
SELECT merchant_id, first(customer_number ORDER BY invoice_number) AS customer_number,
  min(invoice_number) AS qualify_invoice_number, first(invoice_date ORDER BY invoice_number) AS invoice_date,
  first(so_number ORDER BY invoice_number) AS so_number, CAST(sum(invoice_amount) AS DECIMAL(28,2)) AS spend
FROM ({MERCHANT_INVOICES}) WHERE invoice_day >= DATE '2021-03-19' GROUP BY 1 HAVING spend > 500"""

QUALIFIED_ONCE_PER_MERCHANT = f"""
WITH enrolled AS (
  SELECT DISTINCT ON (merchant_id) merchant_id, enrolled_date, entered_date
  FROM ({SIGN_UPS}) ANTI JOIN award_tracker USING (customer_number) JOIN contacts USING (customer_number)
  WHERE enrolled_date >= DATE '2021-02-18' ORDER BY merchant_id, enrolled_date, entered_date)
SELECT * EXCLUDE (spend), spend
FROM ({MERCHANTS_OVER_THRESHOLD}) JOIN enrolled USING (merchant_id) ANTI JOIN award_tracker USING (merchant_id)"""

# From the rows of "awards", this defines "grants" and the books "tracker", "ledger" and "profiles" after them.
_GRANTING = f"""
numbered AS MATERIALIZED (
  SELECT *, row_number() OVER (ORDER BY qualify_invoice_number, {_TRACKER_ORDER}, customer_number) AS row_id
  FROM awards),
chosen AS (
  FROM numbered ANTI JOIN (FROM point_ledger WHERE {PENDING_AWARD}) USING (customer_number)
  WHERE point_status IS NULL QUALIFY row_id = min(row_id) OVER (PARTITION BY customer_number)),
grants AS (
  SELECT row_id, customer_number,
    (SELECT coalesce(max(transaction_number), 0) FROM point_ledger) + row_number() OVER (ORDER BY customer_number)
      AS transaction_number,
    CAST(926 AS BIGINT) AS account_id, CAST(2500 AS BIGINT) AS init_points, CAST(2500 AS BIGINT) AS left_points,
    'P' AS status, 'CourtesyPoint' AS event_type, 'USB' AS country_code, CAST(1003 AS BIGINT) AS company_code,
    'Courtesy Points' AS memo, qualify_invoice_number AS invoice_number, so_number,
    CAST(invoice_date AS DATE) AS invoice_date, CAST(invoice_date AS DATE) + 30 AS activate_date,
    CAST(invoice_date AS DATE) + 150 AS expire_date, {NOW} AS in_date, 'Job' AS in_user
  FROM chosen),
marks AS (SELECT row_id, transaction_number, activate_date, country_code FROM grants),
tracker AS (
  SELECT numbered.* REPLACE (
    'P' AS point_status, activate_date AS active_date, transaction_number AS point_trans_no,
    '; Insert Pending Point' AS memo), true AS changed
  FROM numbered JOIN marks USING (row_id, country_code)
  UNION ALL
  SELECT *, false FROM numbered ANTI JOIN marks USING (row_id, country_code)),
ledger AS (FROM point_ledger UNION ALL BY NAME FROM grants),
profiles AS (
  SELECT *, 'unchanged' AS action FROM point_profiles ANTI JOIN grants USING (customer_number, country_code)
  UNION ALL BY NAME
  SELECT * REPLACE (
    coalesce(pending_points, 0) + 2500 AS pending_points, {NOW} AS last_edit_date, 'Courtesyjob' AS last_edit_user),
    'updated' AS action
  FROM point_profiles SEMI JOIN grants USING (customer_number, country_code)
  UNION ALL BY NAME
  SELECT customer_number, country_code, company_code, init_points AS pending_points, in_date, in_user,
    in_date AS last_edit_date, 'Courtesyjob' AS last_edit_user, 'inserted' AS action
  FROM grants ANTI JOIN point_profiles USING (customer_number, country_code))"""

AFTER_GRANTING = f"WITH awards AS (FROM award_tracker), {_GRANTING}"

GRANTS = f"{AFTER_GRANTING} SELECT * EXCLUDE (row_id) FROM grants"

TRACKER_AFTER_GRANTS = f"""{AFTER_GRANTING}
SELECT customer_number, merchant_id, qualify_invoice_number, country_code, point_status, active_date, point_trans_no,
  memo, changed
FROM tracker"""

PROFILES_AFTER_GRANTS = (
    f"{AFTER_GRANTING} SELECT * EXCLUDE (points_last_expire_date) FROM profiles"
)

UNLINKED_GRANTS = f"""
WITH loose AS (
  SELECT l.customer_number, invoice_number, max(transaction_number) AS point_trans_no,
    last(activate_date ORDER BY transaction_number) AS active_date, count(*) AS loose_grants
  FROM (FROM point_ledger WHERE {PENDING_AWARD}) l
  ANTI JOIN award_tracker t ON t.customer_number = l.customer_number AND t.point_trans_no = transaction_number
  GROUP BY 1, 2),
blank AS (
  SELECT customer_number, qualify_invoice_number AS invoice_number, count(*) AS blank_rows
  FROM award_tracker WHERE country_code = 'USB' GROUP BY 1, 2 HAVING count(point_status) = 0)
SELECT * FROM loose JOIN blank USING (customer_number, invoice_number)"""


def _build_settlement_cte(due: str) -> str:
    """Defines "turns" from the books, stepping through each customer's due rows one at a time."""
    return f"""
due AS MATERIALIZED (
  SELECT row_id, customer_number, active_date, point_trans_no,
    row_number() OVER (PARTITION BY customer_number ORDER BY active_date, point_trans_no, {_TRACKER_ORDER}) AS turn,
    customer_number IN ({_CUSTOMERS_WITH_UNRETURNED_PURCHASES}) AND EXISTS (
      FROM ({PROGRAMME_MEMBERSHIPS}) m WHERE m.customer_number = t.customer_number
      AND active_date + INTERVAL 6 HOUR BETWEEN start_date AND expiration_date) AS eligible
  FROM tracker t WHERE point_status = 'P' AND active_date {due} DATE '2021-03-20'),
entries AS (FROM ledger WHERE country_code = 'USB'),
steps AS (
  SELECT customer_number, CAST(0 AS BIGINT) AS turn, false AS ledger_updated, false AS profile_updated,
    pending_points, active_points, CAST([] AS BIGINT[]) AS activated, CAST(NULL AS BIGINT) AS available_balance,
    (SELECT CAST(coalesce(sum(left_points), 0) AS BIGINT) FROM entries e
     WHERE e.customer_number = due.customer_number AND status = 'A' AND left_points > 0) AS balance
  FROM due LEFT JOIN (FROM profiles WHERE country_code = 'USB') USING (customer_number) WHERE due.turn = 1
  UNION ALL
  SELECT d.customer_number, d.turn,
    coalesce(CASE WHEN eligible THEN status = 'P' AND NOT list_contains(activated, transaction_number)
                  ELSE transaction_number IS NOT NULL END, false) AS ledger_hit,
    coalesce(pending_points, 0) >= 2500 AND (NOT eligible OR coalesce(active_points, 0) >= 0) AS profile_hit,
    IF(profile_hit, pending_points - 2500, pending_points),
    IF(profile_hit AND eligible, coalesce(active_points, 0) + 2500, active_points),
    IF(ledger_hit AND eligible, list_append(activated, transaction_number), activated),
    IF(ledger_hit AND eligible, balance + 2500, NULL),
    IF(ledger_hit AND eligible AND left_points > 0, balance + left_points, balance)
  FROM steps s JOIN due d ON d.customer_number = s.customer_number AND d.turn = s.turn + 1
  LEFT JOIN entries e ON e.customer_number = d.customer_number AND transaction_number = point_trans_no),
turns AS (
  SELECT *, IF(eligible AND ledger_updated AND profile_updated, 'A', 'E') AS point_status,
    CASE WHEN point_status = 'A' THEN ';Actived'
         WHEN eligible THEN IF(ledger_updated, '', ';Point Transaction update fail;')
           || IF(profile_updated, '', ';Profile data error')
         ELSE left(';Cust Not Qualify' || IF(ledger_updated, '', ';Point Transaction update fail')
           || IF(profile_updated, '', ';Profile data erro'), 50) END AS message
  FROM due JOIN steps USING (customer_number, turn))"""


_SETTLED = f"""
balances AS (
  SELECT customer_number, 'USB' AS country_code, bool_or(eligible) AS activated, count(*) AS times,
    last(pending_points ORDER BY turn) AS pending, last(active_points ORDER BY turn) AS active
  FROM turns WHERE profile_updated GROUP BY 1),
settled_profiles AS (
  SELECT customer_number, country_code, IF(times > 0, pending, pending_points) AS pending_points,
    IF(times > 0, active, active_points) AS active_points,
    IF(activated, {NOW} + INTERVAL 120 DAY, points_last_expire_date) AS points_last_expire_date,
    IF(times > 0, {NOW}, last_edit_date) AS last_edit_date,
      IF(times > 0, 'Courtesyjob', last_edit_user) AS last_edit_user,
    coalesce(times, 0) AS applied
  FROM profiles LEFT JOIN balances USING (customer_number, country_code)),
verdicts AS (SELECT row_id, 'USB' AS country_code, point_status AS verdict, message FROM turns),
settled_tracker AS (
  SELECT tracker.* EXCLUDE (row_id, changed) REPLACE (
    coalesce(verdict, point_status) AS point_status, memo || coalesce(message, '') AS memo,
    IF(verdict IS NULL, last_edit_date, {NOW}) AS last_edit_date,
    IF(verdict IS NULL, last_edit_user, 'Courtesyjob') AS last_edit_user)
  FROM tracker LEFT JOIN verdicts USING (row_id, country_code))"""

_STORED_TARGET_TABLES = """WITH RECURSIVE
tracker AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id, false AS changed FROM award_tracker),
ledger AS (FROM point_ledger), profiles AS (FROM point_profiles)"""

AFTER_SETTLING = f"{_STORED_TARGET_TABLES}, {_build_settlement_cte('=')}, {_SETTLED}"

REVOCATIONS = f"""{AFTER_SETTLING}
SELECT customer_number, turn, point_trans_no, ledger_updated, profile_updated, pending_points, point_status, message
FROM turns WHERE NOT eligible"""

ACTIVATIONS = f"""{AFTER_SETTLING}
SELECT customer_number, turn, point_trans_no, available_balance, pending_points, active_points, point_status, message
FROM turns WHERE eligible"""

OVERDUE_SETTLEMENTS = f"""{_STORED_TARGET_TABLES}, {_build_settlement_cte('<')}
SELECT customer_number, turn, active_date, point_trans_no, eligible, ledger_updated, profile_updated, point_status,
  message, pending_points
FROM turns"""

_SETTLED_LEDGER_CTES = f"""
hits AS (
  SELECT point_trans_no AS transaction_number, eligible, max(available_balance) AS spendable, count(*) AS times
  FROM turns WHERE ledger_updated GROUP BY ALL),
settled_ledger AS (
  SELECT transaction_number, customer_number, IF(eligible, 'A', status) AS status,
    IF(NOT eligible, 0, left_points) AS left_points, IF(eligible, spendable, available_balance) AS available_balance,
    memo || coalesce(repeat(IF(eligible, ';Active Courtesy Points', ';Cust Not Qualify'), times), '') AS memo,
    IF(times > 0, {NOW}, last_edit_date) AS last_edit_date,
    IF(times > 0, 'B2B Courtesyjob', last_edit_user) AS last_edit_user, country_code
  FROM ledger LEFT JOIN hits USING (transaction_number))"""

LEDGER_AFTER_SETTLEMENT = f"{AFTER_SETTLING}, {_SETTLED_LEDGER_CTES} SELECT * EXCLUDE (country_code) FROM settled_ledger"

PROFILES_AFTER_SETTLEMENT = f"{AFTER_SETTLING} SELECT * FROM settled_profiles"

TRACKER_AFTER_QUALIFICATION = f"""
SELECT * FROM award_tracker UNION ALL BY NAME
SELECT *, 'USB' AS country_code, {NOW} AS in_date, 'B2B Courtesyjob' AS in_user FROM ({QUALIFIED})"""

DAILY_RUN_CTES = f"""
WITH RECURSIVE awards AS (FROM ({TRACKER_AFTER_QUALIFICATION})), {_GRANTING}, {_build_settlement_cte('=')}, {_SETTLED}"""

TRACKER_AFTER_DAILY_RUN = f"""
{DAILY_RUN_CTES} SELECT * EXCLUDE (entered_date, enrolled_date, so_number) FROM settled_tracker"""

CUSTOMERS_AFTER_DAILY_RUN = f"""{DAILY_RUN_CTES},
counted AS (
  SELECT customer_number, count(*) AS tracker_rows, count(*) FILTER (point_status IS NULL) AS ungranted_rows,
    count(*) FILTER (point_status = 'P') AS pending_rows, count(*) FILTER (point_status = 'A') AS active_rows,
    count(*) FILTER (point_status = 'E') AS error_rows
  FROM settled_tracker GROUP BY 1),
bonuses AS (
  SELECT customer_number, count(*) AS n, sum(left_points) FILTER (
    transaction_number NOT IN (SELECT point_trans_no FROM turns WHERE ledger_updated AND NOT eligible)) AS points
  FROM entries WHERE event_type = 'CourtesyPoint' GROUP BY 1)
SELECT counted.*, coalesce(n, 0) AS courtesy_rows, CAST(coalesce(points, 0) AS BIGINT) AS courtesy_points,
  pending_points, active_points
FROM counted LEFT JOIN bonuses USING (customer_number)
LEFT JOIN (FROM settled_profiles WHERE country_code = 'USB') USING (customer_number)"""


def _changed_columns_sql(*names: str) -> str:
    """The list of those columns in which the rows "earlier" and "later" differ."""
    tests = ", ".join(
        f"IF(earlier.{name} IS DISTINCT FROM later.{name}, '{name}', NULL)"
        for name in names
    )
    return f"list_filter([{tests}], lambda name: name IS NOT NULL AND earlier.customer_number IS NOT NULL)"


CHANGES_OF_DAILY_RUN = f"""{DAILY_RUN_CTES}, {_SETTLED_LEDGER_CTES},
exchanged AS (
  SELECT 'delete' AS operation, * FROM (FROM award_tracker EXCEPT ALL FROM settled_tracker)
  UNION ALL SELECT 'insert', * FROM (FROM settled_tracker EXCEPT ALL FROM award_tracker))
SELECT 'award_tracker' AS table_name, operation, customer_number, country_code, point_trans_no AS transaction_number,
  point_status AS status, CAST([] AS VARCHAR[]) AS changed_columns, CAST(0 AS BIGINT) AS points_change
FROM exchanged
UNION ALL
SELECT 'point_ledger', IF(earlier.customer_number IS NULL, 'insert', 'update') AS operation, later.customer_number,
  later.country_code, transaction_number, later.status,
  {_changed_columns_sql("left_points", "available_balance", "status", "memo", "last_edit_date", "last_edit_user")} AS differing,
  coalesce(later.left_points, 0) - coalesce(earlier.left_points, 0)
FROM settled_ledger later LEFT JOIN point_ledger earlier USING (transaction_number)
WHERE operation = 'insert' OR len(differing) > 0
UNION ALL
SELECT 'point_profiles', IF(earlier.customer_number IS NULL, 'insert', 'update') AS operation, customer_number,
  country_code, NULL, NULL,
  {_changed_columns_sql("pending_points", "active_points", "points_last_expire_date", "last_edit_date", "last_edit_user")}
    AS differing,
  coalesce(later.pending_points, 0) + coalesce(later.active_points, 0)
    - coalesce(earlier.pending_points, 0) - coalesce(earlier.active_points, 0)
FROM settled_profiles later LEFT JOIN point_profiles earlier USING (customer_number, country_code)
WHERE operation = 'insert' OR len(differing) > 0"""

CUSTOMERS_AFTER_REVERSAL = f"""
WITH expired AS MATERIALIZED ({DAILY_RUN_CTES}, {_SETTLED_LEDGER_CTES}
  SELECT s.* FROM settled_ledger s JOIN ledger USING (transaction_number)
  WHERE s.status = 'A' AND s.left_points > 0 AND expire_date < DATE '2021-03-20'),
losses AS (SELECT customer_number, country_code, CAST(sum(left_points) AS BIGINT) AS lost FROM expired GROUP BY ALL),
accounts AS (
  SELECT customer_number, coalesce(later.active_points >= lost, false) AS charged,
    earlier.pending_points AS pending_before, later.pending_points AS pending_now,
    earlier.active_points AS active_before, later.active_points - IF(charged, lost, 0) AS active_now,
    coalesce(pending_before, 0) - coalesce(later.pending_points, 0) AS pending_back,
    coalesce(active_before, 0) - coalesce(later.active_points, 0) AS active_back,
    IF(pending_back = 0, pending_now, coalesce(pending_now, 0) + pending_back) AS pending_moved,
    IF(active_back = 0, active_now, coalesce(active_now, 0) + active_back) AS active_moved
  FROM ({DAILY_RUN_CTES} FROM settled_profiles) later
  LEFT JOIN point_profiles earlier USING (customer_number, country_code)
  LEFT JOIN losses USING (customer_number, country_code) WHERE country_code = 'USB'),
concerned AS (
  SELECT feed.customer_number, count(*) AS changes, count(expired.transaction_number) AS expired_since
  FROM ({CHANGES_OF_DAILY_RUN}) feed
  LEFT JOIN expired ON expired.transaction_number = IF(table_name = 'point_ledger', feed.transaction_number, NULL)
  GROUP BY 1)
SELECT customer_number, changes,
  CASE WHEN expired_since > 0 THEN 'point_ledger'
       WHEN charged AND (pending_back < 0 AND pending_moved < 0 OR active_back < 0 AND active_moved < 0)
       THEN 'point_profiles' END AS held_by,
  IF(held_by IS NOT NULL, pending_now, IF(charged, pending_moved, pending_before)) AS pending_points,
  IF(held_by IS NOT NULL, active_now, IF(charged, active_moved, active_before)) AS active_points
FROM concerned LEFT JOIN accounts USING (customer_number)"""

CUSTOMERS_AFTER_CLEANUP = f"""
WITH judged AS (
  SELECT customer_number, point_trans_no AS transaction_number, merchant_id IS NOT NULL AND 1 < row_number() OVER (
    PARTITION BY merchant_id ORDER BY list_position(['A', 'P', 'E'], point_status), qualify_invoice_number,
      customer_number, {_TRACKER_ORDER}) AS removed
  FROM award_tracker),
orphans AS (SELECT customer_number, transaction_number FROM judged GROUP BY ALL HAVING bool_and(removed)),
cancelled AS (
  FROM point_ledger SEMI JOIN orphans USING (customer_number, transaction_number)
  WHERE country_code = 'USB' AND event_type = 'CourtesyPoint' AND status IN ('P', 'A') AND left_points > 0),
losses AS (
  SELECT customer_number, removed_rows, count(transaction_number) AS cancelled_grants,
    CAST(coalesce(sum(left_points) FILTER (status = 'P'), 0) AS BIGINT) AS pending_cancelled,
    CAST(coalesce(sum(left_points) FILTER (status = 'A'), 0) AS BIGINT) AS active_cancelled
  FROM (SELECT customer_number, count(*) AS removed_rows FROM judged WHERE removed GROUP BY 1)
  LEFT JOIN cancelled USING (customer_number) GROUP BY 1, 2)
SELECT losses.*, pending_points - IF(pending_points >= pending_cancelled, pending_cancelled, 0) AS pending_points,
  active_points - IF(active_points >= active_cancelled, active_cancelled, 0) AS active_points
FROM losses LEFT JOIN (FROM point_profiles WHERE country_code = 'USB') USING (customer_number)"""

ELIGIBILITY = f"""
WITH tested AS (
  SELECT customer_number, customer_number IN (SELECT customer_number FROM ({CURRENT_MEMBERSHIPS})) AS valid_member,
    customer_number IN ({_CUSTOMERS_WITH_UNRETURNED_PURCHASES}) AS kept_invoice
  FROM customers)
SELECT tested.*, valid_member AND kept_invoice AS eligible, CAST(coalesce(balance, 0) AS BIGINT) AS active_balance,
  last_award_number
FROM tested LEFT JOIN (
  SELECT customer_number, sum(left_points) FILTER (status = 'A' AND left_points > 0) AS balance,
    max(transaction_number) FILTER (event_type = 'CourtesyPoint') AS last_award_number
  FROM point_ledger WHERE country_code = 'USB' GROUP BY 1) USING (customer_number)"""

AWARDS_OWED_AS_ADVERTISED = f"""
WITH enrolments AS (
  SELECT DISTINCT merchant_id, enrolled_date
  FROM ({PROGRAMME_MEMBERSHIPS}) JOIN customers USING (customer_number) JOIN contacts USING (customer_number)
  WHERE CAST(enrolled_date AS DATE) BETWEEN DATE '2021-02-14' AND DATE '2021-02-28'
    AND CAST(entered_date AS DATE) BETWEEN DATE '2021-02-14' AND DATE '2021-02-28')
SELECT merchant_id, invoice_number, customer_number, invoice_date, invoice_amount,
  count(*) OVER (PARTITION BY merchant_id) AS purchases,
  coalesce(merchant_id IN (SELECT merchant_id FROM award_tracker), false) AS tracked
FROM ({MERCHANT_INVOICES}) i
WHERE invoice_amount >= 500 AND coalesce(rma_number, 0) = 0 AND EXISTS (
  FROM enrolments e WHERE e.merchant_id = i.merchant_id AND invoice_date >= enrolled_date
  AND invoice_day <= CAST(enrolled_date AS DATE) + 30)
QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY invoice_date, invoice_number) = 1"""

THRESHOLD_SWEEP = f"""
WITH windows (window_days) AS (VALUES (1), (7), (14), (30)),
thresholds (threshold) AS (VALUES (250), (500), (1000), (2000)),
totals AS (
  SELECT window_days AS days, sum(invoice_amount) AS total
  FROM ({MERCHANT_STARTS}) JOIN ({MERCHANT_INVOICES}) USING (merchant_id), windows
  WHERE invoice_date >= since AND invoice_day <= CAST(since AS DATE) + window_days GROUP BY merchant_id, window_days)
SELECT window_days, threshold, count(total) AS merchants, 2500 * merchants AS points,
  CAST(coalesce(sum(total), 0) AS DECIMAL(28,2)) AS spend
FROM (FROM windows, thresholds) LEFT JOIN totals ON days = window_days AND total > threshold GROUP BY 1, 2"""

FUNNEL = f"""
WITH enrolled AS (SELECT customer_number, min(enrolled_date) AS since FROM ({SIGN_UPS}) GROUP BY 1),
purchased AS (
  SELECT DISTINCT customer_number FROM enrolled JOIN invoices USING (customer_number)
  WHERE invoice_amount > 0 AND invoice_date >= since AND CAST(invoice_date AS DATE) <= CAST(since AS DATE) + 30),
tracked AS (FROM purchased SEMI JOIN award_tracker USING (customer_number)),
paid AS (FROM tracked SEMI JOIN (FROM award_tracker WHERE point_status IN ('P', 'A')) USING (customer_number))
SELECT CAST(entered_date AS DATE) AS entered_day, count(*) AS created, count(since) AS enrolled,
  count(*) FILTER (customer_number IN (FROM purchased)) AS purchased,
  count(*) FILTER (customer_number IN (FROM tracked)) AS tracked,
  count(paid.customer_number) AS granted, granted / created AS conversion
FROM customers LEFT JOIN enrolled USING (customer_number) LEFT JOIN paid USING (customer_number)
WHERE entered_date {IN_CAMPAIGN} GROUP BY 1"""

DUPLICATE_AWARDS = """
WITH booked AS (
  SELECT merchant_id, count(*) AS n, sum(init_points) AS points
  FROM (SELECT DISTINCT merchant_id, transaction_number, init_points FROM award_tracker t
        JOIN point_ledger l ON l.customer_number = t.customer_number AND transaction_number = point_trans_no)
  GROUP BY 1)
SELECT merchant_id, count(*) AS tracker_rows, count(DISTINCT customer_number) AS customers,
  count(*) - count(point_status) AS ungranted_rows, coalesce(max(n), 0) AS grants,
  CAST(coalesce(max(points), 0) AS BIGINT) AS granted_points, greatest(granted_points - 2500, 0) AS excess_points
FROM award_tracker LEFT JOIN booked USING (merchant_id) WHERE merchant_id IS NOT NULL GROUP BY 1
HAVING tracker_rows > 1"""

LEDGER_MISMATCHES = """
SELECT t.customer_number, point_trans_no AS transaction_number,
  CASE WHEN point_trans_no IS NULL THEN 'no_link' WHEN l.transaction_number IS NULL THEN 'lost_row'
       WHEN l.customer_number <> t.customer_number THEN 'other_customer'
       WHEN l.country_code IS DISTINCT FROM 'USB' THEN 'other_country'
       WHEN point_status IN ('P', 'A') AND status IS DISTINCT FROM point_status THEN 'status_differs' END AS finding,
  count(*) AS tracker_rows
FROM award_tracker t LEFT JOIN point_ledger l ON l.transaction_number = point_trans_no
WHERE point_status IS NOT NULL AND finding IS NOT NULL GROUP BY 1, 2, 3
UNION ALL
SELECT customer_number, transaction_number, 'untracked', 0
FROM point_ledger l
ANTI JOIN award_tracker t ON t.customer_number = l.customer_number AND point_trans_no = transaction_number
WHERE event_type = 'CourtesyPoint'"""

FAILURE_REASONS = """
WITH failed AS (
  SELECT CAST(date_trunc('month', active_date) AS DATE) AS due_month, count(*) OVER (PARTITION BY due_month) AS total,
    list_distinct([IF(piece IN ('Pr', 'Profile data erro'), 'Profile data error', piece)
                   FOR piece IN [trim(text, ' ') FOR text IN string_split(memo, ';')]
                   IF piece NOT IN ('', 'Insert Pending Point')]) AS reasons
  FROM award_tracker WHERE point_status = 'E')
SELECT due_month, reason, count(*) AS awards, awards / max(total) AS share
FROM (SELECT due_month, total, unnest(IF(len(reasons) > 0, reasons, ['unknown'])) AS reason FROM failed) GROUP BY 1,
  2"""

RETURNED_PURCHASES = """
WITH links AS (
  SELECT DISTINCT t.customer_number, qualify_invoice_number, invoice_amount, rma_number,
    point_trans_no AS transaction_number
  FROM award_tracker t JOIN invoices ON invoice_number = qualify_invoice_number
  WHERE point_status IN ('P', 'A') AND rma_number <> 0),
kept AS (
  SELECT customer_number, count(DISTINCT invoice_number) AS n FROM invoices WHERE coalesce(rma_number, 0) = 0
  GROUP BY 1)
SELECT customer_number, qualify_invoice_number, invoice_amount, rma_number,
  CAST(coalesce(sum(init_points), 0) AS BIGINT) AS granted_points,
  CAST(coalesce(sum(left_points) FILTER (left_points > 0), 0) AS BIGINT) AS recoverable_points,
  coalesce(max(n), 0) AS kept_invoices
FROM links LEFT JOIN point_ledger USING (customer_number, transaction_number) LEFT JOIN kept USING (customer_number)
GROUP BY 1, 2, 3, 4"""

_UNKEYED_TABLES = ("memberships", "contacts", "invoices", "award_tracker")
_UNKNOWN_CUSTOMER_COUNT = "count(*) FILTER (customer_number IS NULL OR customer_number NOT IN (SELECT customer_number FROM customers))"
_VALIDATION_RULES = [
    *(
        (table, "unknown_customer", _UNKNOWN_CUSTOMER_COUNT)
        for table in (*_UNKEYED_TABLES, "point_ledger", "point_profiles")
    ),
    *(
        (
            table,
            "repeated_row",
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))",
        )
        for table in _UNKEYED_TABLES
    ),
    (
        "memberships",
        "bad_period",
        "count(*) - count(*) FILTER (start_date <= expiration_date)",
    ),
    ("contacts", "no_merchant", "count(*) - count(merchant_id)"),
    (
        "invoices",
        "incomplete",
        "count(*) FILTER (invoice_amount IS NULL OR invoice_date IS NULL)",
    ),
    (
        "award_tracker",
        "never_due",
        "count(*) FILTER (point_status = 'P' AND coalesce(active_date < '2021-03-20', true))",
    ),
    ("point_ledger", "bad_status", "count(*) - count(*) FILTER (status IN ('P', 'A'))"),
    (
        "point_profiles",
        "negative_balance",
        "count(*) FILTER (pending_points < 0 OR active_points < 0)",
    ),
]

INPUT_VALIDATION = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS checked_rows, {failed} AS failed_rows FROM {table}"
    for table, rule, failed in _VALIDATION_RULES
)
