"""The mail results in DuckDB's SQL, written for clarity rather than scale. The tests compare the two."""

_PAIRS = """
listed AS (
  SELECT id, CAST(CAST(data_variables AS JSON) AS JSON[]) AS items
  FROM (FROM mail WHERE CASE WHEN json_valid(data_variables) THEN json_type(data_variables) = 'ARRAY' END OFFSET 0)),
readable AS (
  FROM listed WHERE len(list_filter(items, lambda item: json_type(item) NOT IN ('OBJECT', 'NULL'))) = 0),
elements AS (
  SELECT id, CAST(generate_subscripts(items, 1) - 1 AS INT) AS position, unnest(items) AS item FROM readable),
pairs AS (
  SELECT id, position, coalesce(json_type(item), 'NULL') = 'NULL' AS is_null,
    item ->> list_filter(json_keys(item), lambda key: lower(key) = 'name')[-1] AS name,
    item ->> list_filter(json_keys(item), lambda key: lower(key) = 'value')[-1] AS value
  FROM elements)"""

_DATE_FORMATS = [
    date + time
    for date in ("%Y-%m-%d", "%m/%d/%Y", "%B %d, %Y", "%b %d, %Y")
    for time in ("", " %H:%M", " %H:%M:%S", " %I:%M %p", " %I:%M:%S %p")
]

_PARSED_DATES = rf"""{_PAIRS},
texts AS (
  SELECT *, lower(name) = '#dv_deliverydate#' AS wanted,
    regexp_replace(trim(value[16:], ' '), '^(Mon|Tues|Wednes|Thurs|Fri|Satur|Sun)day, ', '') AS text
  FROM pairs),
readings AS (
  SELECT *,
    CASE WHEN name IS NULL THEN 'null_name' WHEN wanted AND coalesce(length(value), 0) < 15 THEN 'bad_value' END
      AS fatal,
    CASE WHEN wanted AND regexp_matches(text, '^\d{{4}}-\d\d-\d\dT.*(Z|[+-]\d\d:\d\d)$')
           THEN make_timestamp(epoch_us(TRY_CAST(text AS TIMESTAMPTZ)))
         WHEN wanted AND regexp_matches(text, '^\d{{4}}-\d\d-\d\dT') THEN TRY_CAST(text AS TIMESTAMP)
         WHEN wanted AND regexp_matches(text, '\d{{4}}') THEN try_strptime(text, {_DATE_FORMATS}) END AS moment
  FROM texts)"""

_BACKFILLED = f"""{_PARSED_DATES},
visited AS (
  SELECT *, coalesce(fatal, CASE WHEN year(moment) < 1753 THEN 'out_of_range' END) AS fault FROM readings
  QUALIFY position <= coalesce(min(position) FILTER (fatal IS NOT NULL) OVER (PARTITION BY id), position)),
found AS (
  SELECT id, arg_max(moment, position) FILTER (year(moment) >= 1753) AS announced,
    arg_min(fault, position) FILTER (fault IS NOT NULL) AS reason, min(position) FILTER (fault IS NOT NULL) AS position
  FROM visited GROUP BY id),
backfilled AS (
  SELECT id, announced, position, mail.delivery_time IS NULL AS tried,
    coalesce(mail.delivery_time, announced) AS delivery_time,
    CASE WHEN tried THEN CASE WHEN id IN (SELECT id FROM readable) THEN reason ELSE 'bad_json' END END AS reject_reason
  FROM mail LEFT JOIN found USING (id))"""

_PIVOTED = r"""
cleaned AS (
  SELECT id, position, lower(name) AS key, trim(value, ' ') AS text, replace(replace(text, '$', ''), ',', '') AS price,
    regexp_full_match(text, '\d{1,18}') AS is_number, regexp_full_match(price, '\d{1,16}(\.\d\d?)?') AS is_price
  FROM pairs),
pivoted AS (
  SELECT id,
    CAST(arg_max(text, position) FILTER (key = '#dv_customernumber#' AND is_number) AS BIGINT) AS customer_number,
    CAST(arg_max(text, position) FILTER (key = '#dv_sonumber#' AND is_number) AS BIGINT) AS so_number,
    upper(arg_max(text, position) FILTER (key = '#dv_shipmethod#' AND text <> '')) AS ship_method,
    upper(arg_max(text, position) FILTER (key = '#dv_warehouse#' AND text <> '')) AS warehouse,
    CAST(arg_max(price, position) FILTER (key = '#dv_ordertotal#' AND is_price) AS DECIMAL(18,2)) AS order_total,
    CAST(count(*) FILTER (key = '#dv_item#') AS INT) AS item_count
  FROM readable LEFT JOIN cleaned USING (id) GROUP BY id)"""

DELIVERY_BACKFILL = (
    f"WITH {_BACKFILLED} SELECT id, delivery_time, reject_reason FROM backfilled"
)

BACKFILL_REJECTS = f"""WITH {_BACKFILLED}
SELECT id, reject_reason AS reason, position, 'ID:' || id || ', Ex:' || reject_reason AS message
FROM backfilled WHERE reject_reason IS NOT NULL"""

BACKFILL_ATTEMPTS = f"""WITH {_BACKFILLED}
SELECT id, CASE WHEN row_number() OVER (ORDER BY id) <= count(*) OVER () // 2 THEN 1 ELSE 2 END AS run_no,
  delivery_time,
  CASE WHEN delivery_time IS NOT NULL THEN 'filled' WHEN reject_reason IS NOT NULL THEN 'rejected' ELSE 'no_date' END
    AS outcome
FROM backfilled WHERE tried"""

VARIABLES_EXPLODED = f"WITH {_PAIRS} SELECT id, position, name, value FROM pairs"

VARIABLES_SERIALIZED = f"""WITH {_PAIRS},
written AS (
  SELECT id, CAST(count(position) AS INT) AS pair_count,
    '[' || coalesce(string_agg(CASE WHEN is_null THEN 'null'
      WHEN NOT is_null THEN CAST(json_object('Name', name, 'Value', value) AS VARCHAR) END, ',' ORDER BY position), '')
      || ']' AS json_text
  FROM readable LEFT JOIN pairs USING (id) GROUP BY id)
SELECT id, pair_count, json_text FROM mail LEFT JOIN written USING (id)"""

VARIABLES_PIVOTED = f"""
WITH {_PAIRS}, {_PIVOTED} SELECT id, pivoted.* EXCLUDE (id) FROM mail LEFT JOIN pivoted USING (id)"""

VARIABLE_CATALOG = f"""WITH {_PAIRS},
named AS (
  SELECT id, lower(name) AS name, value, count(*) OVER (PARTITION BY id, lower(name)) AS uses
  FROM pairs WHERE name IS NOT NULL)
SELECT name, count(DISTINCT id) AS mails, count(*) AS pairs, count(DISTINCT id) FILTER (uses > 1) AS repeating_mails,
  count(*) - count(value) AS null_values, count(DISTINCT value) AS distinct_values,
  CAST(max(length(value)) AS INT) AS longest_value
FROM named GROUP BY name"""

DELIVERY_LEAD_TIME = f"""WITH {_BACKFILLED}, {_PIVOTED},
latest AS (
  FROM backfilled JOIN pivoted USING (id) WHERE delivery_time IS NOT NULL
  QUALIFY id = max(id) OVER (PARTITION BY so_number)),
ordered AS (SELECT so_number, min(invoice_date) AS ordered_at FROM invoices WHERE invoice_date IS NOT NULL GROUP BY 1),
leads AS (
  SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS order_month, ship_method,
    CAST(date_diff('day', CAST(ordered_at AS DATE), CAST(delivery_time AS DATE)) AS INT) AS days
  FROM latest JOIN ordered USING (so_number))
SELECT order_month, ship_method, count(*) AS orders, avg(days) AS mean_days,
  list(days ORDER BY days)[(count(*) * 50 + 99) // 100] AS median_days,
  list(days ORDER BY days)[(count(*) * 90 + 99) // 100] AS p90_days
FROM leads GROUP BY 1, 2"""

DELIVERY_CHANGES = f"""WITH {_BACKFILLED}, {_PIVOTED},
steps AS (
  SELECT id, so_number, CAST(announced AS DATE) AS day, lag(day) OVER (PARTITION BY so_number ORDER BY id) AS before
  FROM backfilled JOIN pivoted USING (id) WHERE announced IS NOT NULL AND so_number IS NOT NULL)
SELECT so_number, count(*) AS mails, count(*) FILTER (day <> before) AS changes,
  count(*) FILTER (day > before) AS delays,
  arg_min(day, id) AS first_day, arg_max(day, id) AS last_day, CAST(last_day - first_day AS INT) AS slip_days
FROM steps GROUP BY so_number HAVING changes > 0"""

UNPROCESSED_MAIL = "SELECT id, data_variables FROM mail WHERE delivery_time IS NULL"

VARIABLE_LISTS = f"""WITH {_PAIRS},
lists AS (
  SELECT id, coalesce(list(name ORDER BY position) FILTER (position IS NOT NULL), []) AS names,
    coalesce(list(value ORDER BY position) FILTER (position IS NOT NULL), []) AS texts
  FROM readable LEFT JOIN pairs USING (id) GROUP BY id)
SELECT id, names, texts FROM mail LEFT JOIN lists USING (id)"""

_OCCURRENCE = "CAST(row_number() OVER (PARTITION BY id ORDER BY position) - 1 AS INT) AS occurrence"

DELIVERY_VALUES = (
    f"WITH {_PARSED_DATES} SELECT id, {_OCCURRENCE}, value FROM readings WHERE wanted"
)

DELIVERY_LABELS = f"""
SELECT CASE WHEN length(value) >= 15 THEN value[:15] END AS label, count(*) AS uses,
  min(value[16:]) FILTER (length(value) >= 15) AS lowest_text,
    max(value[16:]) FILTER (length(value) >= 15) AS highest_text
FROM ({DELIVERY_VALUES}) GROUP BY 1"""

DELIVERY_PARSED_DATES = f"""WITH {_PARSED_DATES}
SELECT id, {_OCCURRENCE}, CASE WHEN length(value) >= 15 THEN value[16:] END AS date_text,
  CAST(moment AS VARCHAR) AS read_as
FROM readings WHERE wanted"""
