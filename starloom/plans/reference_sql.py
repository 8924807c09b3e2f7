"""Reference SQL for DuckDB: the same results computed by plain queries.

Each constant is one SELECT over the source tables, registered as views
under their own names (companies, customers, products, order_headers,
order_lines, marketing_leads, access_log, http_status).  Tests run them in
DuckDB and compare with the Spark jobs.  Surrogate keys are numbered by
``row_number`` here; no constant exposes them, since their values are free.
"""

from __future__ import annotations

# The two order-system extracts, oldest first.
PREVIOUS_EXTRACT = "2021-01-10"
CURRENT_EXTRACT = "2021-01-11"
# Reporting date of the monthly sales reports.
AS_OF_YEAR = 2026


def _day_first(x: str) -> str:
    cut = f"split_part(trim({x}), ' ', 1)"
    return (
        rf"(CASE WHEN regexp_full_match({cut}, '\d{{1,2}}/\d{{1,2}}/\d{{4}}') "
        f"THEN CAST(try_strptime({cut}, '%d/%m/%Y') AS DATE) END)"
    )


def _key(d: str) -> str:
    return f"CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INTEGER)"


def _shift(d: str) -> str:
    return f"CAST({d} + INTERVAL 5 YEAR AS DATE)"


def _tk(x: str) -> str:
    return f"lower(rtrim({x}))"


def _blank_null(x: str) -> str:
    return rf"(CASE WHEN regexp_full_match({x}, '\s*') THEN NULL ELSE {x} END)"


_Q = r'"([^"\\]*(?:\\.[^"\\]*)*)"'
LOG_PATTERN_RE2 = (
    r"(\S+) (\S+) (\S+) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2}) ([+-]\d{4}|0000)\] "
    + _Q + r" (\d{3}) (\d+|-) " + _Q + " " + _Q
)


def _device(ua: str) -> str:
    o, c, s = f"instr({ua}, '(')", f"instr({ua}, ')')", f"instr({ua}, ';')"
    inner = f"substring({ua}, {o} + 1, greatest({c} - {o} - 1, 0))"
    e = f"(CASE WHEN instr({inner}, ';') > 0 THEN {s} ELSE {c} END)"
    return f"(CASE WHEN {c} > {o} AND {e} > {o} THEN substring({ua}, {o} + 1, {e} - {o} - 1) END)"


# ---------------------------------------------------------------- building blocks

CLASSIFIED_LOG_CTE = f"""
log_split AS (
  SELECT file_name, line_no, line,
         regexp_full_match(line, '{LOG_PATTERN_RE2}') AS matched,
         regexp_extract(line, '^{LOG_PATTERN_RE2}$',
           ['host','identity','remote_user','time_text','zone','request','status_text','bytes_text','referer','user_agent']) AS f
  FROM access_log
),
classified_log AS MATERIALIZED (
  SELECT file_name, line_no,
         CASE WHEN matched THEN f.host END AS host,
         CASE WHEN matched THEN f.identity END AS identity,
         CASE WHEN matched THEN f.remote_user END AS remote_user,
         CASE WHEN matched THEN
           try_strptime(f.time_text || ' ' || CASE WHEN f.zone = '0000' THEN '+0000' ELSE f.zone END,
                        '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC' END AS received_at,
         CASE WHEN matched THEN CAST((CASE WHEN f.zone LIKE '-%' THEN -1 ELSE 1 END)
              * (TRY_CAST(substring(right(f.zone, 4), 1, 2) AS INTEGER) * 60
                 + TRY_CAST(substring(right(f.zone, 4), 3, 2) AS INTEGER)) AS INTEGER) END AS zone_offset_minutes,
         CASE WHEN matched THEN f.request END AS request,
         CASE WHEN matched THEN TRY_CAST(f.status_text AS INTEGER) END AS status,
         CASE WHEN matched AND f.bytes_text <> '-' THEN TRY_CAST(f.bytes_text AS BIGINT) END AS bytes,
         CASE WHEN matched THEN f.referer END AS referer,
         CASE WHEN matched THEN f.user_agent END AS user_agent
  FROM log_split
),
parsed_log AS (
  SELECT * FROM classified_log WHERE received_at IS NOT NULL
)"""

DIMENSIONS_CTE = f"""
dim_companies AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY cuit, company_name, company_type) AS sk_company,
         cuit, company_name, company_type
  FROM companies
),
dim_customer AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY c.sk_company, p.customer_id, p.full_name, p.birth_date, p.document,
                                     p.country, p.username) AS sk_customer,
         c.sk_company, p.customer_id, p.full_name, {_day_first('p.birth_date')} AS birth_date,
         p.document, p.cuit, p.country, p.username
  FROM customers p JOIN dim_companies c ON p.cuit = c.cuit
),
dim_products AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY c.sk_company, p.product_id, p.product_name, p.unit_price, p.size,
                                     p.valid_from, p.valid_to) AS sk_product,
         c.sk_company AS sk_supplier_company, p.product_id, p.product_name, c.cuit AS supplier_cuit,
         p.unit_price, p.size,
         {_key(_day_first('p.valid_from'))} AS valid_from, {_key(_day_first('p.valid_to'))} AS valid_to
  FROM products p JOIN dim_companies c ON p.cuit = c.cuit
)"""

STAGED_LEADS_CTE = f"""
lead_clean AS (
  SELECT {_blank_null('first_name')} AS first_name, {_blank_null('last_name')} AS last_name,
         {_blank_null('full_name')} AS full_name, {_blank_null('document')} AS document,
         {_blank_null('birth_date')} AS birth_text, {_blank_null('campaign')} AS campaign
  FROM marketing_leads
),
staged_leads AS (
  SELECT first_name, last_name, full_name, document, {_day_first('birth_text')} AS birth_date, campaign
  FROM lead_clean
  WHERE first_name IS NOT NULL AND (birth_text IS NULL OR {_day_first('birth_text')} IS NOT NULL)
),
dim_marketinglead AS MATERIALIZED (
  SELECT s.*, c.sk_customer, c.sk_customer IS NOT NULL AS converted_user
  FROM staged_leads s LEFT JOIN dim_customer c
    ON {_tk('s.full_name')} = {_tk('c.full_name')} AND {_tk('s.document')} = {_tk('c.document')}
   AND s.birth_date = c.birth_date
)"""


def _candidates(name: str, extract: str) -> str:
    later = (
        f"CASE WHEN {_day_first('l.last_edited_when')} > {_day_first('h.last_edited_when')} "
        f"THEN {_day_first('l.last_edited_when')} ELSE {_day_first('h.last_edited_when')} END"
    )
    return f"""
{name} AS MATERIALIZED (
  SELECT p.sk_product, c.sk_customer, l.order_line_id, l.order_id, l.product_id, l.quantity, l.unit_price,
         {_key(_shift(_day_first('h.order_date')))} AS order_date, h.customer_id,
         {_key(_shift(later))} AS last_edited_when, 'Active' AS order_status, l.supplier_cuit,
         {_key(_shift(_day_first('h.last_edited_when')))} AS header_edit_key
  FROM order_lines l
  JOIN order_headers h ON l.order_id = h.order_id AND h.extract_date = DATE '{extract}'
  JOIN dim_products p ON p.product_id = l.product_id AND p.supplier_cuit = l.supplier_cuit
  JOIN dim_customer c ON c.customer_id = h.customer_id
  WHERE l.extract_date = DATE '{extract}'
)"""


_FACT_COLS = (
    "sk_product, sk_customer, order_line_id, order_id, product_id, quantity, unit_price, order_date, "
    "customer_id, last_edited_when, order_status, supplier_cuit"
)


def _run(n: int, previous: str | None, extract: str, detect: str) -> str:
    cand = f"cand{n}"
    inserted = f"ins{n}"
    if previous is None:
        insert = f"""
{inserted} AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY order_id, order_line_id, sk_product, sk_customer, quantity, unit_price,
                                     last_edited_when) AS sk, {_FACT_COLS}
  FROM {cand}
)"""
    else:
        insert = f"""
new{n} AS (
  SELECT * FROM {cand} c
  WHERE NOT EXISTS (SELECT 1 FROM {previous} f WHERE f.order_id = c.order_id AND f.order_line_id = c.order_line_id)
),
{inserted} AS MATERIALIZED (
  SELECT sk, {_FACT_COLS} FROM {previous}
  UNION ALL
  SELECT (SELECT coalesce(max(sk), 0) FROM {previous})
         + row_number() OVER (ORDER BY order_id, order_line_id, sk_product, sk_customer, quantity, unit_price,
                                       last_edited_when) AS sk, {_FACT_COLS}
  FROM new{n}
)"""
    deleted = f"""
del{n} AS (
  SELECT sk, sk_product, sk_customer, order_line_id, order_id, product_id, quantity, unit_price, order_date,
         customer_id, last_edited_when,
         CASE WHEN EXISTS (SELECT 1 FROM order_headers h WHERE h.extract_date = DATE '{extract}'
                           AND h.order_id = f.order_id) THEN order_status ELSE 'Inactive' END AS order_status,
         supplier_cuit
  FROM {inserted} f
)"""
    if detect == "header":
        change = f"""
chg{n} AS (
  SELECT sk, last_edited_when, quantity, unit_price FROM (
    SELECT f.sk, c.last_edited_when, c.quantity, c.unit_price,
           row_number() OVER (PARTITION BY f.sk ORDER BY c.last_edited_when DESC NULLS LAST,
                              c.quantity DESC NULLS LAST, c.unit_price DESC NULLS LAST) AS rn
    FROM del{n} f JOIN {cand} c ON f.order_id = c.order_id AND f.order_line_id = c.order_line_id
    WHERE c.header_edit_key <> f.last_edited_when
  ) WHERE rn = 1
),
fact{n} AS MATERIALIZED (
  SELECT f.sk, f.sk_product, f.sk_customer, f.order_line_id, f.order_id, f.product_id,
         CASE WHEN g.sk IS NULL THEN f.quantity ELSE g.quantity END AS quantity,
         CASE WHEN g.sk IS NULL THEN f.unit_price ELSE g.unit_price END AS unit_price,
         f.order_date, f.customer_id,
         CASE WHEN g.sk IS NULL THEN f.last_edited_when ELSE g.last_edited_when END AS last_edited_when,
         f.order_status, f.supplier_cuit
  FROM del{n} f LEFT JOIN chg{n} g ON f.sk = g.sk
)"""
    else:
        change = f"""
chg{n} AS (
  SELECT order_id, order_line_id, last_edited_when, quantity, unit_price FROM (
    SELECT c.*, row_number() OVER (PARTITION BY order_id, order_line_id ORDER BY last_edited_when DESC NULLS LAST,
                                   quantity DESC NULLS LAST, unit_price DESC NULLS LAST) AS rn
    FROM {cand} c
  ) WHERE rn = 1
),
fact{n} AS MATERIALIZED (
  SELECT f.sk, f.sk_product, f.sk_customer, f.order_line_id, f.order_id, f.product_id,
         CASE WHEN g.order_id IS NULL THEN f.quantity ELSE g.quantity END AS quantity,
         CASE WHEN g.order_id IS NULL THEN f.unit_price ELSE g.unit_price END AS unit_price,
         f.order_date, f.customer_id,
         CASE WHEN g.order_id IS NULL THEN f.last_edited_when ELSE g.last_edited_when END AS last_edited_when,
         f.order_status, f.supplier_cuit
  FROM del{n} f LEFT JOIN chg{n} g ON f.order_id = g.order_id AND f.order_line_id = g.order_line_id
)"""
    return ",".join([_candidates(cand, extract), insert, deleted, change])


def fact_orders_cte(detect: str = "header") -> str:
    """CTEs ending in ``fact_orders``: both extracts loaded in order."""
    return ",".join(
        [
            _run(1, None, PREVIOUS_EXTRACT, detect),
            _run(2, "fact1", CURRENT_EXTRACT, detect),
            "\nfact_orders AS (SELECT * FROM fact2)",
        ]
    )


def _visits(name: str, drop_late: bool) -> str:
    first_file = (
        "  QUALIFY file_name = min(file_name) OVER (PARTITION BY user_key, visit_date)\n" if drop_late else ""
    )
    return f"""
{name}_hits AS (
  SELECT file_name, {_tk('remote_user')} AS user_key, host AS remote_host, user_agent,
         {_key('CAST(received_at AS DATE)')} AS visit_date
  FROM parsed_log WHERE remote_user <> '-'
{first_file}),
{name} AS MATERIALIZED (
  SELECT c.sk_customer, h.remote_host, c.username, h.user_agent, h.visit_date,
         {_device('h.user_agent')} AS device, count(*) AS no_visits
  FROM {name}_hits h JOIN dim_customer c ON {_tk('c.username')} = h.user_key
  GROUP BY c.sk_customer, h.remote_host, c.username, h.user_agent, h.visit_date
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


WAREHOUSE_CTE = ",".join([CLASSIFIED_LOG_CTE, DIMENSIONS_CTE, STAGED_LEADS_CTE])
ORDERS = _with(DIMENSIONS_CTE, fact_orders_cte("header"))
VISITS = _with(CLASSIFIED_LOG_CTE, DIMENSIONS_CTE, _visits("fact_webvisits", True),
               _visits("fact_webvisits_recount", False))
ALL = _with(WAREHOUSE_CTE, fact_orders_cte("header"), _visits("fact_webvisits", True),
            _visits("fact_webvisits_recount", False))
LOG = _with(CLASSIFIED_LOG_CTE)
REVENUE = "CAST(sum(quantity * unit_price) AS DECIMAL(38,2))"

# ------------------------------------------------------------------ the queries

STAGE_MARKETING_LEADS_SQL = _with(STAGED_LEADS_CTE.split(",\ndim_marketinglead")[0]) + "SELECT * FROM staged_leads"

STAGE_WEBLOGS_SQL = LOG + """SELECT file_name, line_no, host AS remote_host, remote_user, received_at, user_agent
FROM parsed_log"""

PARSE_ACCESS_LOG_SQL = LOG + """SELECT file_name, line_no, host, identity, remote_user, received_at,
       zone_offset_minutes, request, status, bytes, referer, user_agent
FROM parsed_log"""

BUILD_DIM_DATE_SQL = """WITH days AS (
  SELECT CAST(d AS DATE) AS the_date FROM range(DATE '2010-01-01', DATE '2040-01-01', INTERVAL 1 DAY) t(d)
)
SELECT CAST(year(the_date) * 10000 + month(the_date) * 100 + day(the_date) AS INTEGER) AS sk_date,
       the_date,
       CAST(day(the_date) AS INTEGER) AS the_day,
       dayname(the_date) AS the_day_name,
       CAST(floor((dayofyear(the_date) + dayofweek(date_trunc('year', the_date)) + 1 - 2) / 7) + 1 AS INTEGER) AS the_week,
       CAST(weekofyear(the_date) AS INTEGER) AS the_iso_week,
       CAST(dayofweek(the_date) + 1 AS INTEGER) AS the_day_of_week,
       CAST(month(the_date) AS INTEGER) AS the_month,
       monthname(the_date) AS the_month_name,
       CAST(quarter(the_date) AS INTEGER) AS the_quarter,
       CAST(year(the_date) AS INTEGER) AS the_year,
       CAST(date_trunc('month', the_date) AS DATE) AS the_first_of_month,
       make_date(year(the_date), 12, 31) AS the_last_of_year,
       CAST(dayofyear(the_date) AS INTEGER) AS the_day_of_year
FROM days"""

CONVERT_LEADS_WITHOUT_KEYS_SQL = _with(DIMENSIONS_CTE, STAGED_LEADS_CTE.split(",\ndim_marketinglead")[0]) + f"""SELECT s.first_name, s.last_name, s.full_name, s.document, s.birth_date, s.campaign,
       m.sk_customer IS NOT NULL AS converted_user
FROM staged_leads s
LEFT JOIN LATERAL (
  SELECT min(c.sk_customer) AS sk_customer FROM dim_customer c
  WHERE {_tk('s.full_name')} = {_tk('c.full_name')} AND {_tk('s.document')} = {_tk('c.document')}
    AND s.birth_date = c.birth_date
) m ON TRUE"""

DETECT_DELETED_ORDERS_SQL = f"""WITH gone AS (
  SELECT DISTINCT order_id FROM order_headers WHERE extract_date = DATE '{PREVIOUS_EXTRACT}'
  EXCEPT SELECT order_id FROM order_headers WHERE extract_date = DATE '{CURRENT_EXTRACT}'
)
SELECT g.order_id,
       (SELECT count(DISTINCT order_line_id) FROM order_lines l
         WHERE l.order_id = g.order_id AND l.extract_date = DATE '{PREVIOUS_EXTRACT}') AS lines_before,
       (SELECT count(DISTINCT order_line_id) FROM order_lines l
         WHERE l.order_id = g.order_id AND l.extract_date = DATE '{CURRENT_EXTRACT}') AS lines_left
FROM gone g"""

ORDER_LINE_CHANGES_SQL = f"""WITH a AS (
  SELECT DISTINCT order_line_id, order_id, product_id, quantity, unit_price, last_edited_when, supplier_cuit
  FROM order_lines WHERE extract_date = DATE '{PREVIOUS_EXTRACT}'
), b AS (
  SELECT DISTINCT order_line_id, order_id, product_id, quantity, unit_price, last_edited_when, supplier_cuit
  FROM order_lines WHERE extract_date = DATE '{CURRENT_EXTRACT}'
), only_a AS (SELECT * FROM a EXCEPT SELECT * FROM b),
   only_b AS (SELECT * FROM b EXCEPT SELECT * FROM a),
changed AS (SELECT order_line_id FROM only_a UNION SELECT order_line_id FROM only_b),
ids AS (
  SELECT order_line_id, max(order_id) AS order_id FROM (SELECT * FROM a UNION ALL SELECT * FROM b)
  GROUP BY order_line_id
)
SELECT i.order_line_id, i.order_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM a WHERE a.order_line_id = i.order_line_id) THEN 'inserted'
            WHEN NOT EXISTS (SELECT 1 FROM b WHERE b.order_line_id = i.order_line_id) THEN 'deleted'
            ELSE 'updated' END AS change_type
FROM ids i WHERE i.order_line_id IN (SELECT order_line_id FROM changed)"""


def _sales_by_month(active_only: bool) -> str:
    year = AS_OF_YEAR - 1
    status = "AND order_status = 'Active'" if active_only else ""
    return ORDERS + f"""SELECT monthname(make_date(order_date // 10000, (order_date // 100) % 100, order_date % 100))
         AS the_month_name,
       CAST({year} AS INTEGER) AS the_year, {REVENUE} AS sales_value, count(DISTINCT order_id) AS no_orders
FROM fact_orders
WHERE order_date BETWEEN {year}0101 AND {year}1231 {status}
GROUP BY 1"""


SALES_BY_MONTH_LAST_YEAR_SQL = _sales_by_month(False)
SALES_BY_MONTH_ACTIVE_ONLY_SQL = _sales_by_month(True)

MOST_POPULAR_DEVICES_SQL = VISITS + """SELECT CAST(row_number() OVER (ORDER BY visits DESC, device ASC NULLS LAST) AS INTEGER) AS rank_no,
       device, visits
FROM (SELECT device, CAST(sum(no_visits) AS BIGINT) AS visits FROM fact_webvisits GROUP BY device)
ORDER BY visits DESC, device ASC NULLS LAST LIMIT 5"""

_COUNTRY_VISITS = """country_visits AS (
  SELECT lower(rtrim(c.country)) AS country_key, min(c.country) AS country,
         CAST(sum(v.no_visits) AS BIGINT) AS visits,
         count(DISTINCT c.customer_id) AS customers, count(DISTINCT v.visit_date) AS days
  FROM fact_webvisits v JOIN dim_customer c ON v.sk_customer = c.sk_customer
  GROUP BY 1
), top AS (
  SELECT * FROM country_visits ORDER BY visits DESC, country_key ASC NULLS LAST LIMIT 1
)"""

TOP_COUNTRY_SQL = VISITS.rstrip("\n") + "," + _COUNTRY_VISITS + "\nSELECT country, visits FROM top"

VISITS_BY_COUNTRY_SQL = VISITS.rstrip("\n") + "," + _COUNTRY_VISITS + """
SELECT country_key, country, visits, customers, days FROM country_visits"""


def _top_products_in_top_country(active_only: bool) -> str:
    status = "AND f.order_status = 'Active'" if active_only else ""
    return ALL.rstrip("\n") + "," + _COUNTRY_VISITS + f"""
SELECT CAST(row_number() OVER (ORDER BY qty_ordered DESC NULLS LAST, product_id) AS INTEGER) AS rank_no,
       product_id, qty_ordered
FROM (
  SELECT f.product_id, CAST(sum(f.quantity) AS BIGINT) AS qty_ordered
  FROM fact_orders f JOIN dim_customer c ON f.sk_customer = c.sk_customer
  WHERE lower(rtrim(c.country)) = (SELECT country_key FROM top) {status}
  GROUP BY f.product_id
)
ORDER BY qty_ordered DESC NULLS LAST, product_id LIMIT 100"""


TOP_PRODUCTS_IN_TOP_COUNTRY_SQL = _top_products_in_top_country(False)
TOP_PRODUCTS_IN_TOP_COUNTRY_ACTIVE_ONLY_SQL = _top_products_in_top_country(True)

MONTHLY_SALES_HISTORY_SQL = ORDERS + f"""SELECT CAST(order_date // 10000 AS INTEGER) AS order_year,
       CAST((order_date // 100) % 100 AS INTEGER) AS order_month,
       {REVENUE} AS sales_value, count(DISTINCT order_id) AS no_orders, count(*) AS lines,
       count(*) FILTER (WHERE order_status = 'Inactive') AS inactive_lines
FROM fact_orders GROUP BY 1, 2"""

TOP_PRODUCTS_PER_COUNTRY_SQL = ORDERS + """SELECT country_key, rank_no, product_id, qty_ordered FROM (
  SELECT country_key, product_id, qty_ordered,
         CAST(row_number() OVER (PARTITION BY country_key ORDER BY qty_ordered DESC NULLS LAST, product_id)
              AS INTEGER) AS rank_no
  FROM (
    SELECT lower(rtrim(c.country)) AS country_key, f.product_id, CAST(sum(f.quantity) AS BIGINT) AS qty_ordered
    FROM fact_orders f JOIN dim_customer c ON f.sk_customer = c.sk_customer
    WHERE c.country IS NOT NULL
    GROUP BY 1, 2
  )
) WHERE rank_no <= 10"""

SALES_BY_SUPPLIER_SQL = ORDERS + f"""SELECT supplier_cuit, {REVENUE} AS sales_value, CAST(sum(quantity) AS BIGINT) AS quantity,
       count(DISTINCT order_id) AS no_orders, count(DISTINCT product_id) AS products
FROM fact_orders GROUP BY supplier_cuit"""

SALES_BY_BUYER_COMPANY_SQL = ORDERS + f"""SELECT c.cuit, {REVENUE} AS sales_value, count(DISTINCT f.order_id) AS no_orders,
       count(DISTINCT f.customer_id) AS customers
FROM fact_orders f JOIN dim_customer c ON f.sk_customer = c.sk_customer
GROUP BY c.cuit"""

CUSTOMER_SALES_SUMMARY_SQL = ORDERS + f"""SELECT customer_id, count(DISTINCT order_id) AS orders, count(*) AS lines, {REVENUE} AS sales_value,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT order_id) FILTER (WHERE order_status = 'Active') AS active_orders
FROM fact_orders GROUP BY customer_id"""

TOP_CUSTOMERS_BY_REVENUE_SQL = ORDERS + f"""SELECT CAST(row_number() OVER (ORDER BY sales_value DESC, customer_id) AS INTEGER) AS rank_no,
       customer_id, sales_value, no_orders
FROM (
  SELECT customer_id, {REVENUE} AS sales_value, count(DISTINCT order_id) AS no_orders
  FROM fact_orders GROUP BY customer_id
) WHERE sales_value IS NOT NULL
ORDER BY sales_value DESC, customer_id LIMIT 100"""

TOP_PRODUCTS_OVERALL_SQL = ORDERS + """SELECT CAST(row_number() OVER (ORDER BY qty_ordered DESC NULLS LAST, product_id) AS INTEGER) AS rank_no,
       product_id, qty_ordered
FROM (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS qty_ordered FROM fact_orders GROUP BY product_id)
ORDER BY qty_ordered DESC NULLS LAST, product_id LIMIT 100"""

CUSTOMER_MONTHLY_ACTIVITY_SQL = ALL + f"""SELECT coalesce(v.customer_id, o.customer_id) AS customer_id,
       coalesce(v.activity_month, o.activity_month) AS activity_month,
       coalesce(v.visits, 0) AS visits, coalesce(o.orders, 0) AS orders, o.sales_value
FROM (
  SELECT c.customer_id, CAST(w.visit_date // 100 AS INTEGER) AS activity_month, CAST(sum(w.no_visits) AS BIGINT) AS visits
  FROM fact_webvisits_recount w JOIN dim_customer c ON w.sk_customer = c.sk_customer GROUP BY 1, 2
) v FULL OUTER JOIN (
  SELECT customer_id, CAST(order_date // 100 AS INTEGER) AS activity_month, count(DISTINCT order_id) AS orders,
         {REVENUE} AS sales_value
  FROM fact_orders GROUP BY 1, 2
) o ON v.customer_id = o.customer_id AND v.activity_month = o.activity_month"""

VISITORS_WITHOUT_ORDERS_SQL = ALL + """SELECT c.customer_id, min(c2.username) AS username, v.visits, v.days, v.last_visit_date
FROM (
  SELECT c.customer_id, CAST(sum(w.no_visits) AS BIGINT) AS visits, count(DISTINCT w.visit_date) AS days,
         max(w.visit_date) AS last_visit_date
  FROM fact_webvisits_recount w JOIN dim_customer c ON w.sk_customer = c.sk_customer
  GROUP BY c.customer_id
) v
JOIN (SELECT DISTINCT customer_id FROM dim_customer) c ON c.customer_id = v.customer_id
JOIN dim_customer c2 ON c2.customer_id = v.customer_id
WHERE NOT EXISTS (SELECT 1 FROM fact_orders f WHERE f.customer_id = v.customer_id)
GROUP BY c.customer_id, v.visits, v.days, v.last_visit_date"""

VISIT_TO_ORDER_LAG_SQL = ALL + """SELECT v.customer_id, v.first_visit_date, min(f.order_date) AS first_order_after,
       CAST(date_diff('day', strptime(CAST(v.first_visit_date AS VARCHAR), '%Y%m%d')::DATE,
                      strptime(CAST(min(f.order_date) AS VARCHAR), '%Y%m%d')::DATE) AS INTEGER) AS lag_days
FROM (
  SELECT c.customer_id, min(w.visit_date) AS first_visit_date
  FROM fact_webvisits_recount w JOIN dim_customer c ON w.sk_customer = c.sk_customer
  GROUP BY c.customer_id
) v
LEFT JOIN fact_orders f ON f.customer_id = v.customer_id AND f.order_date >= v.first_visit_date
GROUP BY v.customer_id, v.first_visit_date"""

DAILY_VISITS_BY_DEVICE_SQL = VISITS + """SELECT visit_date, device, CAST(sum(no_visits) AS BIGINT) AS visits
FROM fact_webvisits_recount GROUP BY visit_date, device"""

DROPPED_LATE_VISITS_SQL = VISITS + """SELECT r.visit_date, CAST(sum(r.counted) AS BIGINT) AS counted,
       CAST(sum(coalesce(i.loaded, 0)) AS BIGINT) AS loaded,
       CAST(sum(r.counted) - sum(coalesce(i.loaded, 0)) AS BIGINT) AS dropped,
       count(*) FILTER (WHERE coalesce(i.loaded, 0) < r.counted) AS customer_days
FROM (SELECT visit_date, sk_customer, sum(no_visits) AS counted FROM fact_webvisits_recount GROUP BY 1, 2) r
LEFT JOIN (SELECT visit_date, sk_customer, sum(no_visits) AS loaded FROM fact_webvisits GROUP BY 1, 2) i
  ON r.visit_date = i.visit_date AND r.sk_customer = i.sk_customer
GROUP BY r.visit_date"""

LEAD_CONVERSION_BY_CAMPAIGN_SQL = _with(DIMENSIONS_CTE, STAGED_LEADS_CTE) + """SELECT campaign, count(*) AS leads,
       count(DISTINCT (lower(rtrim(full_name)), lower(rtrim(document)), birth_date)) AS people,
       count(*) FILTER (WHERE converted_user) AS converted,
       CAST(count(*) FILTER (WHERE converted_user) AS DOUBLE) / count(*) AS conversion_rate
FROM dim_marketinglead GROUP BY campaign"""

SALES_BY_LEAD_CAMPAIGN_SQL = _with(DIMENSIONS_CTE, STAGED_LEADS_CTE, fact_orders_cte("header")) + f"""SELECT r.campaign, count(DISTINCT r.sk_customer) AS customers,
       count(DISTINCT r.sk_customer) FILTER (WHERE f.order_id IS NOT NULL) AS buyers,
       {REVENUE} AS sales_value, count(DISTINCT f.order_id) AS no_orders
FROM (SELECT DISTINCT campaign, sk_customer FROM dim_marketinglead WHERE converted_user) r
LEFT JOIN fact_orders f ON f.sk_customer = r.sk_customer
GROUP BY r.campaign"""

SALES_BY_CAMPAIGN_MONTH_SQL = _with(DIMENSIONS_CTE, STAGED_LEADS_CTE, fact_orders_cte("header")) + f"""SELECT r.campaign,
       CAST(f.order_date // 100 AS INTEGER) AS order_month, count(DISTINCT f.sk_customer) AS buyers,
       count(DISTINCT f.order_id) AS no_orders, {REVENUE} AS sales_value
FROM (SELECT DISTINCT campaign, sk_customer FROM dim_marketinglead WHERE converted_user) r
JOIN fact_orders f ON f.sk_customer = r.sk_customer
GROUP BY ALL"""

CUSTOMER_RETENTION_SQL = ORDERS.rstrip("\n") + f""",
dated AS MATERIALIZED (
  SELECT customer_id, order_date // 100 AS month, quantity, unit_price,
         min(order_date // 100) OVER (PARTITION BY customer_id) AS cohort
  FROM fact_orders WHERE order_date IS NOT NULL),
cohorts AS (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY cohort)
SELECT CAST(cohort AS INTEGER) AS cohort_month,
       CAST((month // 100 - cohort // 100) * 12 + month % 100 - cohort % 100 AS INTEGER) AS months_later,
       cohort_size, count(DISTINCT customer_id) AS buyers,
       count(DISTINCT customer_id) / CAST(cohort_size AS DOUBLE) AS retention, {REVENUE} AS sales_value
FROM dated JOIN cohorts USING (cohort)
GROUP BY cohort, month, cohort_size"""

PRODUCTS_BOUGHT_TOGETHER_SQL = ORDERS.rstrip("\n") + """,
baskets AS MATERIALIZED (SELECT DISTINCT order_id, product_id FROM fact_orders),
held AS MATERIALIZED (SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id)
SELECT p.a AS product_a, p.b AS product_b, p.both_held AS orders_both, x.orders AS orders_a, y.orders AS orders_b,
       CAST(p.both_held AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM baskets)
         / (CAST(x.orders AS DOUBLE) * y.orders) AS lift
FROM (SELECT l.product_id AS a, r.product_id AS b, count(*) AS both_held
      FROM baskets l JOIN baskets r ON l.order_id = r.order_id AND l.product_id < r.product_id
      GROUP BY ALL) p
JOIN held x ON x.product_id = p.a JOIN held y ON y.product_id = p.b"""

UNLOADED_ORDER_LINES_SQL = _with(DIMENSIONS_CTE) + f"""SELECT * FROM (
  SELECT order_line_id, order_id, product_id, supplier_cuit,
         order_id NOT IN (SELECT order_id FROM day_headers) AS missing_header,
         CASE WHEN order_id NOT IN (SELECT order_id FROM day_headers) THEN NULL
              WHEN order_id IN (SELECT order_id FROM day_headers WHERE customer_id IN (SELECT customer_id FROM dim_customer)) THEN NULL
              WHEN order_id IN (SELECT order_id FROM day_headers WHERE customer_id IN (SELECT customer_id FROM customers))
              THEN 'company unknown' ELSE 'not in source' END AS customer_problem,
         CASE WHEN supplier_cuit IS NULL THEN 'no supplier'
              WHEN EXISTS (SELECT 1 FROM dim_products d WHERE d.product_id = l.product_id AND d.supplier_cuit = l.supplier_cuit) THEN NULL
              WHEN EXISTS (SELECT 1 FROM products s WHERE s.product_id = l.product_id AND s.cuit = l.supplier_cuit)
              THEN 'company unknown' ELSE 'not in source' END AS product_problem,
         CAST(quantity * unit_price AS DECIMAL(38,2)) AS lost_value
  FROM order_lines l WHERE extract_date = DATE '{CURRENT_EXTRACT}')
WHERE missing_header OR customer_problem IS NOT NULL OR product_problem IS NOT NULL""".replace(
    "day_headers", f"(SELECT order_id, customer_id FROM order_headers WHERE extract_date = DATE '{CURRENT_EXTRACT}')"
)

WEB_SESSIONS_SQL = LOG.rstrip("\n") + """,
visits AS (
  SELECT lower(remote_user) AS visitor, CASE WHEN remote_user = '-' THEN host END AS remote_host,
         CASE WHEN remote_user = '-' THEN user_agent END AS agent, host, received_at, status
  FROM parsed_log),
breaks AS (
  SELECT *, coalesce(received_at - lag(received_at) OVER (PARTITION BY visitor, remote_host, agent ORDER BY received_at)
                     > INTERVAL 30 MINUTE, TRUE) AS opens
  FROM visits),
numbered AS (
  SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY visitor, remote_host, agent ORDER BY received_at
                                              RANGE UNBOUNDED PRECEDING) AS no
  FROM breaks)
SELECT visitor, remote_host, agent AS user_agent, min(received_at) AS started_at, max(received_at) AS ended_at,
       count(*) AS hits, count(DISTINCT host) AS hosts, count(*) FILTER (WHERE status >= 400) AS failed_hits
FROM numbered GROUP BY visitor, remote_host, agent, no"""

HITS_BY_STATUS_CLASS_SQL = LOG + """SELECT p.status, s.status_description, s.status_type, p.hits,
       CAST(p.hits AS DOUBLE) / sum(p.hits) OVER () AS share
FROM (SELECT status, count(*) AS hits FROM parsed_log GROUP BY status) p
LEFT JOIN http_status s ON s.status = p.status"""

TRAFFIC_BY_HOUR_SQL = LOG + """SELECT CAST(dayofweek(received_at) + 1 AS INTEGER) AS day_of_week,
       CAST(hour(received_at) AS INTEGER) AS hour_of_day, count(*) AS hits,
       count(DISTINCT remote_user) FILTER (WHERE remote_user <> '-') AS users,
       count(*) FILTER (WHERE status >= 400) AS error_hits
FROM parsed_log GROUP BY 1, 2"""

ERROR_HITS_BY_DAY_SQL = LOG + """SELECT CAST(p.received_at AS DATE) AS visit_day, count(*) AS hits,
       count(*) FILTER (WHERE s.status_type = 'client_error') AS client_errors,
       count(*) FILTER (WHERE s.status_type = 'server_error') AS server_errors,
       count(*) FILTER (WHERE s.status IS NULL) AS unknown_codes,
       CAST(count(*) FILTER (WHERE s.status_type IN ('client_error', 'server_error')) AS DOUBLE) / count(*)
         AS error_share
FROM parsed_log p LEFT JOIN http_status s ON s.status = p.status
GROUP BY 1"""

UNATTRIBUTED_HITS_BY_DAY_SQL = LOG + """SELECT CAST(received_at AS DATE) AS visit_day,
       count(*) FILTER (WHERE remote_user = '-') AS anonymous,
       count(*) FILTER (WHERE remote_user <> '-' AND lower(rtrim(remote_user)) NOT IN (
           SELECT lower(rtrim(username)) FROM customers WHERE username IS NOT NULL)) AS unknown_users,
       count(*) AS total
FROM parsed_log GROUP BY 1"""

DEVICE_OF_USER_AGENT_SQL = LOG + f"""SELECT user_agent, {_device('user_agent')} AS device, count(*) AS hits
FROM parsed_log GROUP BY user_agent"""

LOG_FILE_AUDIT_SQL = LOG + """SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE received_at IS NULL) AS invalid,
       count(*) FILTER (WHERE CAST(received_at AS DATE) < strptime(regexp_extract(file_name, '(\\d{8})', 1), '%Y%m%d')::DATE) AS late,
       count(*) FILTER (WHERE CAST(received_at AS DATE) > strptime(regexp_extract(file_name, '(\\d{8})', 1), '%Y%m%d')::DATE) AS early,
       min(received_at) AS min_received_at, max(received_at) AS max_received_at
FROM classified_log GROUP BY file_name"""


def _not_null_part(table: str, cols: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
        f"count(*) AS row_count FROM {table}"
        for c in cols
    )


SOURCE_NOT_NULL_VIOLATIONS_SQL = " UNION ALL ".join(
    [
        _not_null_part("companies", ["cuit"]),
        _not_null_part("customers", ["customer_id", "full_name", "birth_date", "document"]),
        _not_null_part("products", ["product_id", "cuit", "valid_from"]),
        _not_null_part("order_headers", ["order_id", "customer_id", "order_date"]),
        _not_null_part("order_lines", ["order_line_id", "order_id", "product_id"]),
        _not_null_part("marketing_leads", ["first_name"]),
    ]
)

_WIDTHS = [
    ("companies", "company_name", 80), ("companies", "company_type", 80),
    ("customers", "full_name", 80), ("customers", "birth_date", 20), ("customers", "document", 80),
    ("customers", "country", 80), ("customers", "username", 80),
    ("products", "product_name", 250), ("products", "size", 80), ("products", "valid_from", 20),
    ("products", "valid_to", 20),
    ("order_headers", "order_date", 20), ("order_headers", "last_edited_when", 20),
    ("order_lines", "last_edited_when", 20),
    ("marketing_leads", "first_name", 80), ("marketing_leads", "last_name", 80),
    ("marketing_leads", "full_name", 80), ("marketing_leads", "document", 80), ("marketing_leads", "campaign", 80),
]

SOURCE_LENGTH_VIOLATIONS_SQL = LOG + " UNION ALL ".join(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, {n} AS max_allowed, "
        f"count(*) FILTER (WHERE length({c}) > {n}) AS too_long, CAST(max(length({c})) AS INTEGER) AS max_length "
        f"FROM {t}"
        for t, c, n in _WIDTHS
    ]
    + [
        f"SELECT 'access_log', 'user_agent_{n}', {n}, count(*) FILTER (WHERE length(user_agent) > {n}), "
        f"CAST(max(length(user_agent)) AS INTEGER) FROM parsed_log"
        for n in (500, 300)
    ]
)

DUPLICATE_SOURCE_KEYS_SQL = """SELECT 'companies' AS table_name, CAST(cuit AS VARCHAR) AS key_text, count(*) AS row_count,
       count(DISTINCT (cuit, company_name, company_type)) AS versions
FROM companies GROUP BY cuit HAVING count(*) >= 2
UNION ALL
SELECT 'customers', CAST(customer_id AS VARCHAR), count(*),
       count(DISTINCT (customer_id, full_name, birth_date, document, cuit, country, username))
FROM customers GROUP BY customer_id HAVING count(*) >= 2
UNION ALL
SELECT 'products', concat_ws('|', product_id, cuit), count(*),
       count(DISTINCT (product_id, product_name, cuit, unit_price, size, valid_from, valid_to))
FROM products GROUP BY product_id, cuit HAVING count(*) >= 2
UNION ALL
SELECT 'order_headers', concat_ws('|', order_id, CAST(extract_date AS VARCHAR)), count(*),
       count(DISTINCT (order_id, customer_id, order_date, last_edited_when, extract_date))
FROM order_headers GROUP BY order_id, extract_date HAVING count(*) >= 2
UNION ALL
SELECT 'order_lines', concat_ws('|', order_line_id, CAST(extract_date AS VARCHAR)), count(*),
       count(DISTINCT (order_line_id, order_id, product_id, quantity, unit_price, last_edited_when, supplier_cuit,
                       extract_date))
FROM order_lines GROUP BY order_line_id, extract_date HAVING count(*) >= 2"""

ORPHAN_REFERENCES_SQL = """SELECT 'customer_company' AS relation,
       count(*) FILTER (WHERE cuit IS NOT NULL AND cuit NOT IN (SELECT cuit FROM companies WHERE cuit IS NOT NULL)) AS orphans,
       count(*) AS checked FROM customers
UNION ALL
SELECT 'product_supplier', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM companies c WHERE c.cuit = p.cuit)), count(*)
FROM products p
UNION ALL
SELECT 'order_customer', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = h.customer_id)),
       count(*) FROM order_headers h
UNION ALL
SELECT 'line_order', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM order_headers h
       WHERE h.order_id = l.order_id AND h.extract_date = l.extract_date)), count(*) FROM order_lines l
UNION ALL
SELECT 'line_product', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM products p
       WHERE p.product_id = l.product_id AND p.cuit = l.supplier_cuit)), count(*) FROM order_lines l"""


def _date_audit_part(t: str, c: str) -> str:
    valid = f"{_day_first(c)} IS NOT NULL"
    blank = f"({c} IS NOT NULL AND trim({c}) = '')"
    return (
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
        f"count(*) FILTER (WHERE {blank}) AS blank, count(*) FILTER (WHERE {valid}) AS valid, "
        f"count(*) FILTER (WHERE {c} = '31/12/9999') AS open_ended, "
        f"count(*) FILTER (WHERE {valid} AND contains(trim({c}), ' ')) AS with_time, "
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT {blank} AND NOT ({valid})) AS invalid FROM {t}"
    )


DATE_TEXT_AUDIT_SQL = " UNION ALL ".join(
    _date_audit_part(t, c)
    for t, c in [
        ("customers", "birth_date"), ("products", "valid_from"), ("products", "valid_to"),
        ("order_headers", "order_date"), ("order_headers", "last_edited_when"),
        ("order_lines", "last_edited_when"), ("marketing_leads", "birth_date"),
    ]
)

CUSTOMER_NAME_VARIANTS_SQL = """SELECT customer_id, count(DISTINCT full_name) AS spellings,
       count(DISTINCT lower(rtrim(full_name))) AS names, count(DISTINCT lower(rtrim(full_name))) >= 2 AS renamed,
       count(DISTINCT document) AS documents
FROM customers GROUP BY customer_id HAVING count(DISTINCT full_name) >= 2"""

MULTI_SUPPLIER_PRODUCTS_SQL = """SELECT product_id, count(DISTINCT cuit) AS suppliers, min(unit_price) AS min_price,
       max(unit_price) AS max_price
FROM products GROUP BY product_id HAVING count(DISTINCT cuit) >= 2"""

CUSTOMER_IDENTITY_GROUPS_SQL = """WITH RECURSIVE nodes AS (
  SELECT DISTINCT customer_id FROM customers
), attrs AS (
  SELECT DISTINCT customer_id, 'd:' || lower(rtrim(document)) AS attr FROM customers WHERE document IS NOT NULL
  UNION
  SELECT DISTINCT customer_id, 'u:' || lower(rtrim(username)) FROM customers WHERE username IS NOT NULL
), edges AS (
  SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst FROM attrs a JOIN attrs b ON a.attr = b.attr
), reach(src, dst) AS (
  SELECT customer_id, customer_id FROM nodes
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
), comp AS (
  SELECT src AS customer_id, min(dst) AS group_id FROM reach GROUP BY src
)
SELECT c.customer_id, c.group_id,
       (SELECT count(*) FROM comp c2 WHERE c2.group_id = c.group_id) AS group_size,
       (SELECT count(DISTINCT lower(rtrim(x.full_name))) FROM customers x JOIN comp c3 ON x.customer_id = c3.customer_id
         WHERE c3.group_id = c.group_id) AS names
FROM comp c"""

APPROX_DISTINCT_ORDERS_BY_MONTH_EXACT_SQL = ORDERS + f"""SELECT CAST(order_date // 10000 AS INTEGER) AS order_year,
       CAST((order_date // 100) % 100 AS INTEGER) AS order_month,
       {REVENUE} AS sales_value, CAST(count(DISTINCT order_id) AS DOUBLE) AS no_orders
FROM fact_orders GROUP BY 1, 2"""

APPROX_DAILY_UNIQUE_HOSTS_EXACT_SQL = LOG + """SELECT CAST(received_at AS DATE) AS visit_day, count(*) AS hits,
       CAST(count(DISTINCT host) AS DOUBLE) AS unique_hosts, CAST(count(DISTINCT remote_user) AS DOUBLE) AS unique_users
FROM parsed_log GROUP BY 1"""

def _quality(table: str, required: list[str], widths: list[tuple[str, int]]) -> str:
    not_null = " OR ".join(f"{c} IS NULL" for c in required) or "FALSE"
    wide = " OR ".join(f"coalesce(length({c}) > {n}, FALSE)" for c, n in widths) or "FALSE"
    return (
        f"SELECT '{table}' AS table_name, 'pk' AS check_name, CAST(0 AS BIGINT) AS violations\n"
        f"UNION ALL SELECT '{table}', 'not_null', count(*) FILTER (WHERE {not_null}) FROM {table}\n"
        f"UNION ALL SELECT '{table}', 'width', count(*) FILTER (WHERE {wide}) FROM {table}"
    )


_W = {"company_name": 80, "company_type": 80, "full_name": 80, "first_name": 80, "last_name": 80, "document": 80,
      "country": 80, "username": 80, "campaign": 80, "size": 80, "remote_host": 80, "device": 80,
      "product_name": 250, "user_agent": 300}
_QUALITY_COLUMNS = {
    "dim_companies": (["company_name", "company_type"], []),
    "dim_customer": (["full_name", "document", "country", "username"], ["full_name", "birth_date", "document"]),
    "dim_products": (["product_name", "size"], ["valid_from"]),
    "dim_marketinglead": (["first_name", "last_name", "full_name", "document", "campaign"], []),
    "fact_orders": ([], ["order_date", "sk_product", "sk_customer"]),
    "fact_webvisits": (["remote_host", "username", "user_agent", "device"], []),
}

WAREHOUSE_QUALITY_REPORT_SQL = ALL + "\nUNION ALL\n".join(
    _quality(t, required, [(c, _W[c]) for c in cols]) for t, (cols, required) in _QUALITY_COLUMNS.items()
) + """
UNION ALL SELECT 'fact_orders', 'fk', count(*) FILTER (WHERE
    (sk_product IS NOT NULL AND sk_product NOT IN (SELECT sk_product FROM dim_products))
    OR (sk_customer IS NOT NULL AND sk_customer NOT IN (SELECT sk_customer FROM dim_customer))) FROM fact_orders
UNION ALL SELECT 'fact_webvisits', 'fk', count(*) FILTER (WHERE
    sk_customer IS NOT NULL AND sk_customer NOT IN (SELECT sk_customer FROM dim_customer)) FROM fact_webvisits"""


# Loads whose surrogate keys are free: the same rows without key columns.
LOADS_WITHOUT_KEYS_SQL = {
    "load_dim_companies": _with(DIMENSIONS_CTE) + "SELECT cuit, company_name, company_type FROM dim_companies",
    "load_dim_customer": _with(DIMENSIONS_CTE)
    + "SELECT customer_id, full_name, birth_date, document, cuit, country, username FROM dim_customer",
    "load_dim_products": _with(DIMENSIONS_CTE)
    + "SELECT product_id, product_name, supplier_cuit, unit_price, size, valid_from, valid_to FROM dim_products",
    "load_dim_marketinglead": _with(DIMENSIONS_CTE, STAGED_LEADS_CTE)
    + "SELECT first_name, last_name, full_name, document, birth_date, campaign, converted_user FROM dim_marketinglead",
    "load_fact_orders": ORDERS
    + "SELECT order_line_id, order_id, product_id, quantity, unit_price, order_date, customer_id, last_edited_when, "
    "order_status, supplier_cuit FROM fact_orders",
    "load_fact_orders_detect_values": _with(DIMENSIONS_CTE, fact_orders_cte("values"))
    + "SELECT order_line_id, order_id, product_id, quantity, unit_price, order_date, customer_id, last_edited_when, "
    "order_status, supplier_cuit FROM fact_orders",
    "insert_order_lines": _with(DIMENSIONS_CTE, _candidates("cand", CURRENT_EXTRACT))
    + "SELECT order_line_id, order_id, product_id, quantity, unit_price, order_date, customer_id, last_edited_when, "
    "order_status, supplier_cuit FROM cand",
    "load_fact_webvisits": VISITS
    + "SELECT remote_host, username, user_agent, visit_date, device, no_visits FROM fact_webvisits",
    "load_fact_webvisits_recount": VISITS
    + "SELECT remote_host, username, user_agent, visit_date, device, no_visits FROM fact_webvisits_recount",
}

# Queries whose result is fully determined, by name.
BY_QUERY = {
    "build_dim_date": BUILD_DIM_DATE_SQL,
    "stage_marketing_leads": STAGE_MARKETING_LEADS_SQL,
    "stage_weblogs": STAGE_WEBLOGS_SQL,
    "parse_access_log": PARSE_ACCESS_LOG_SQL,
    "detect_deleted_orders": DETECT_DELETED_ORDERS_SQL,
    "order_line_changes": ORDER_LINE_CHANGES_SQL,
    "sales_by_month_last_year": SALES_BY_MONTH_LAST_YEAR_SQL,
    "sales_by_month_active_only": SALES_BY_MONTH_ACTIVE_ONLY_SQL,
    "most_popular_devices": MOST_POPULAR_DEVICES_SQL,
    "top_country": TOP_COUNTRY_SQL,
    "visits_by_country": VISITS_BY_COUNTRY_SQL,
    "top_products_in_top_country": TOP_PRODUCTS_IN_TOP_COUNTRY_SQL,
    "top_products_in_top_country_active_only": TOP_PRODUCTS_IN_TOP_COUNTRY_ACTIVE_ONLY_SQL,
    "monthly_sales_history": MONTHLY_SALES_HISTORY_SQL,
    "top_products_per_country": TOP_PRODUCTS_PER_COUNTRY_SQL,
    "sales_by_supplier": SALES_BY_SUPPLIER_SQL,
    "sales_by_buyer_company": SALES_BY_BUYER_COMPANY_SQL,
    "customer_sales_summary": CUSTOMER_SALES_SUMMARY_SQL,
    "top_customers_by_revenue": TOP_CUSTOMERS_BY_REVENUE_SQL,
    "top_products_overall": TOP_PRODUCTS_OVERALL_SQL,
    "customer_monthly_activity": CUSTOMER_MONTHLY_ACTIVITY_SQL,
    "visitors_without_orders": VISITORS_WITHOUT_ORDERS_SQL,
    "daily_visits_by_device": DAILY_VISITS_BY_DEVICE_SQL,
    "visit_to_order_lag": VISIT_TO_ORDER_LAG_SQL,
    "dropped_late_visits": DROPPED_LATE_VISITS_SQL,
    "lead_conversion_by_campaign": LEAD_CONVERSION_BY_CAMPAIGN_SQL,
    "sales_by_lead_campaign": SALES_BY_LEAD_CAMPAIGN_SQL,
    "sales_by_campaign_month": SALES_BY_CAMPAIGN_MONTH_SQL,
    "customer_retention": CUSTOMER_RETENTION_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "unloaded_order_lines": UNLOADED_ORDER_LINES_SQL,
    "web_sessions": WEB_SESSIONS_SQL,
    "hits_by_status_class": HITS_BY_STATUS_CLASS_SQL,
    "traffic_by_hour": TRAFFIC_BY_HOUR_SQL,
    "error_hits_by_day": ERROR_HITS_BY_DAY_SQL,
    "unattributed_hits_by_day": UNATTRIBUTED_HITS_BY_DAY_SQL,
    "device_of_user_agent": DEVICE_OF_USER_AGENT_SQL,
    "log_file_audit": LOG_FILE_AUDIT_SQL,
    "source_not_null_violations": SOURCE_NOT_NULL_VIOLATIONS_SQL,
    "source_length_violations": SOURCE_LENGTH_VIOLATIONS_SQL,
    "duplicate_source_keys": DUPLICATE_SOURCE_KEYS_SQL,
    "orphan_references": ORPHAN_REFERENCES_SQL,
    "date_text_audit": DATE_TEXT_AUDIT_SQL,
    "customer_name_variants": CUSTOMER_NAME_VARIANTS_SQL,
    "multi_supplier_products": MULTI_SUPPLIER_PRODUCTS_SQL,
    "customer_identity_groups": CUSTOMER_IDENTITY_GROUPS_SQL,
    "warehouse_quality_report": WAREHOUSE_QUALITY_REPORT_SQL,
}
