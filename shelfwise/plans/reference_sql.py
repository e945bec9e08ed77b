"""Reference SQL for the queries, in DuckDB's dialect, over the delivered
tables registered as views under their own names.

These statements restate what each query returns in plain SQL, written
independently of the Spark plans (full outer joins and `row_number` where
the Spark side uses shifted aggregation and struct minimums). Tests run both
and compare. Shared steps are CTE fragments; every constant is one complete
statement.
"""

from __future__ import annotations

# Unicode White_Space as an RE2 character-class body.
_WS = r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
_NUM = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"
_TOKENS = "'#N/A', 'N/A', 'n/a', 'NA', 'nan', 'NaN', 'NULL', 'null', 'None'"


def _t(x: str) -> str:
    return f"nullif(regexp_replace({x}, '^[{_WS}]+|[{_WS}]+$', '', 'g'), '')"


def _u(x: str) -> str:
    return f"upper({_t(x)})"


def _n(x: str) -> str:
    t = _t(x)
    return (
        f"coalesce(CASE WHEN regexp_full_match({t}, '{_NUM}') THEN TRY_CAST({t} AS DECIMAL(38,18)) END, "
        "CAST(0 AS DECIMAL(38,18)))"
    )


def _nt(x: str) -> str:
    t = _t(x)
    return f"CASE WHEN {t} IN ({_TOKENS}) THEN NULL ELSE {t} END"


def _code_key(x: str) -> str:
    k0 = _t(f"regexp_replace({x}, '^.*:', '')")
    k2 = f"regexp_replace(regexp_replace({k0}, '[.]0$', ''), '^0+', '')"
    return f"CASE WHEN {k0} IS NULL THEN NULL WHEN {k2} = '' THEN '0' ELSE {k2} END"


def _name_key(x: str) -> str:
    return f"regexp_replace({_u(x)}, '[{_WS}]+', ' ', 'g')"


def _month(label: str) -> str:
    t = f"trim({label})"
    return (
        f"CAST(coalesce(try_strptime('1 ' || {t}, '%d %B %Y'), try_strptime('1 ' || {t}, '%d %b %Y')) AS DATE)"
    )


def _exact_ratio_4(c: str, q: str) -> str:
    """c / q rounded half-even to 4 places, exactly: a double estimate of the
    lower 4-place step k, then an exact decimal comparison of c against the
    midpoint (k + 1/2) * q decides the step."""
    k = f"CAST(floor(CAST({c} AS DOUBLE) / CAST({q} AS DOUBLE) * 10000) AS DECIMAL(20,0))"
    lhs = f"(CAST({c} AS DECIMAL(30,16)) * 20000)"
    rhs = f"(({k} * 2 + 1) * CAST({q} AS DECIMAL(20,8)))"
    up = f"({lhs} > {rhs} OR ({lhs} = {rhs} AND {k} % 2 = 1))"
    return f"CAST(({k} + CASE WHEN {up} THEN 1 ELSE 0 END) * 0.0001 AS DECIMAL(18,4))"


def _has(name: str) -> str:
    return f"list_contains(list_transform(header, lambda h: {_t('h')}), '{name}')"


# Effective files, their distinct sheet lines and the conformed rows.
CONFORMED_CTES = f"""
eff_files AS (
  SELECT file_id, account_name AS Account_Name, layout,
         strftime({_month('report_month')}, '%B %Y') AS Report_Month,
         {_has('Category')} AS has_cat, {_has('Cat_Class_Name')} AS has_cls,
         {_has('Manufacturer_Name')} AS has_mfr, {_has('MFG_GR_name')} AS has_grp
  FROM (SELECT *, row_number() OVER (PARTITION BY account_name, file_name
                                     ORDER BY received_at DESC, file_id DESC) AS rn
        FROM stock_files) WHERE rn = 1
),
lines_a AS (SELECT DISTINCT ON (r.file_id, r.row_no) r.*, e.Report_Month, e.Account_Name
            FROM stock_rows_a r JOIN eff_files e ON r.file_id = e.file_id AND e.layout = 'A'),
lines_b AS (SELECT DISTINCT ON (r.file_id, r.row_no) r.*, e.Report_Month, e.Account_Name
            FROM stock_rows_b r JOIN eff_files e ON r.file_id = e.file_id AND e.layout = 'B'),
lines_c AS (SELECT DISTINCT ON (r.file_id, r.row_no) r.*, e.Report_Month, e.Account_Name,
                   e.has_cat, e.has_cls, e.has_mfr, e.has_grp
            FROM stock_rows_c r JOIN eff_files e ON r.file_id = e.file_id AND e.layout = 'C'),
conf_a AS (
  SELECT file_id, row_no, Report_Month, Account_Name,
         {_t("replace(c_br_code, '.0', '')")} AS Store_Code, {_u('c_name')} AS Store_Name,
         CAST(NULL AS VARCHAR) AS Pincode,
         coalesce({_u('State')}, 'WEST BENGAL') AS State, coalesce({_u('City')}, 'UNASSIGNED') AS City,
         {_t('c_item_code')} AS Product_Code, {_u('c_name_2')} AS Product_Name,
         coalesce({_u('item_category_class_name')}, 'PHARMA') AS Category,
         coalesce({_u('c_mfac_name')}, 'UNASSIGNED') AS Manufacturer_Name,
         {_n('n_bal_qty')} AS q, {_n('n_pur_amt')} AS c, {_n('n_mrp_amt')} AS m
  FROM lines_a
),
conf_b AS (
  SELECT file_id, row_no, Report_Month, Account_Name,
         {_t('StoreId')} AS Store_Code, {_u('StoreName')} AS Store_Name,
         {_t("regexp_replace(Pincode, '[.]0$', '')")} AS Pincode,
         coalesce({_u('State')}, 'TELANGANA') AS State, coalesce({_u('City')}, 'HYDERABAD') AS City,
         {_t('ProductId')} AS Product_Code, {_u('ProductName')} AS Product_Name,
         coalesce({_u('AuditForm')}, 'MEDICINES') AS Category,
         coalesce({_u('ManufacturerName')}, 'UNASSIGNED') AS Manufacturer_Name,
         {_n('AvailableQty')} AS q, {_n('Cost_Value_E_Tax')} AS c, {_n('MRP_Value')} AS m
  FROM lines_b
),
base_c AS (
  SELECT file_id, row_no, Report_Month, Account_Name,
         {_t("replace(brcode, '.0', '')")} AS Store_Code, {_u('brname')} AS Store_Name,
         {_t("replace(i_code, '.0', '')")} AS Product_Code, {_u('i_name')} AS Product_Name,
         coalesce(CASE WHEN has_cat THEN {_u('Category')} WHEN has_cls THEN {_u('Cat_Class_Name')} END,
                  'GENERAL') AS Category,
         coalesce(CASE WHEN has_mfr THEN {_u('Manufacturer_Name')} WHEN has_grp THEN {_u('MFG_GR_name')} END,
                  'UNASSIGNED') AS Manufacturer_Name,
         {_n('StkQty')} AS q, {_n('StkValue')} AS c, CAST(0 AS DECIMAL(38,18)) AS m
  FROM lines_c
),
stores_c AS (
  SELECT Store_Code, Store_Name, {_code_key('Store_Code')} AS code_key, {_name_key('Store_Name')} AS name_key
  FROM (SELECT DISTINCT Store_Code, Store_Name FROM base_c)
),
map_first AS (
  SELECT code_key, name_key, main_pin FROM (
    SELECT {_code_key('branch')} AS code_key, {_name_key('BR_Name')} AS name_key,
           {_t(f"regexp_replace({_t('PinCode')}, '[.]0$', '')")} AS main_pin,
           row_number() OVER (PARTITION BY {_code_key('branch')}, {_name_key('BR_Name')} ORDER BY row_no) AS rn
    FROM store_map WHERE lower({_t('Chain_Name')}) = 'orvita health') WHERE rn = 1
),
master_first AS (
  SELECT pin_key, State, District FROM (
    SELECT {_t('Pin_Code')} AS pin_key, State, District,
           row_number() OVER (PARTITION BY {_t('Pin_Code')} ORDER BY row_no) AS rn
    FROM pincode_master) WHERE rn = 1
),
supp_first AS (
  SELECT code_key, pin, st, dist FROM (
    SELECT {_code_key(_nt('Store_Code'))} AS code_key, {_nt('Pincode')} AS pin,
           {_nt('State')} AS st, {_nt('District')} AS dist,
           row_number() OVER (PARTITION BY {_code_key(_nt('Store_Code'))} ORDER BY row_no) AS rn
    FROM store_geo_supplement) WHERE rn = 1
),
geo AS (
  SELECT s.Store_Code, s.Store_Name,
         coalesce(m.main_pin, sp.pin) AS Pincode,
         coalesce({_u('pm.State')}, {_u('sp.st')}, 'UNASSIGNED') AS State,
         coalesce({_u('pm.District')}, {_u('sp.dist')}, 'UNASSIGNED') AS City
  FROM stores_c s
  LEFT JOIN map_first m ON s.code_key = m.code_key AND s.name_key = m.name_key
  LEFT JOIN master_first pm ON m.main_pin = pm.pin_key
  LEFT JOIN supp_first sp ON s.code_key = sp.code_key
),
conf_c AS (
  SELECT b.file_id, b.row_no, b.Report_Month, b.Account_Name, b.Store_Code, b.Store_Name,
         g.Pincode, g.State, g.City, b.Product_Code, b.Product_Name, b.Category, b.Manufacturer_Name,
         b.q, b.c, b.m
  FROM base_c b LEFT JOIN geo g
    ON b.Store_Code IS NOT DISTINCT FROM g.Store_Code AND b.Store_Name IS NOT DISTINCT FROM g.Store_Name
),
raw_rows AS (SELECT * FROM conf_a UNION ALL SELECT * FROM conf_b UNION ALL SELECT * FROM conf_c),
conformed AS (
  SELECT file_id, row_no, Report_Month, Account_Name, Store_Code, Store_Name, Pincode, State, City,
         Product_Code, Product_Name, Category, Manufacturer_Name,
         CAST(round_even(q, 2) AS DECIMAL(18,2)) AS Stock_Qty,
         CAST(round_even(c, 2) AS DECIMAL(18,2)) AS Stock_Cost_Value,
         CAST(round_even(m, 2) AS DECIMAL(18,2)) AS Stock_MRP_Value,
         CAST(CASE WHEN q > 0 THEN {_exact_ratio_4('c', 'q')} ELSE 0 END AS DECIMAL(18,4)) AS Unit_Cost
  FROM raw_rows
)"""

# The model over the conformed rows.
MODEL_CTES = (
    CONFORMED_CTES
    + f""",
clean AS (SELECT * FROM conformed WHERE Stock_Qty >= 0),
quarantine AS (SELECT * FROM conformed WHERE Stock_Qty < 0),
staging AS (
  SELECT Report_Month, Account_Name, Store_Code, Product_Code,
         CAST(sum(Stock_Qty) AS DECIMAL(18,2)) AS Stock_Qty,
         CAST(sum(Stock_Cost_Value) AS DECIMAL(18,2)) AS Stock_Cost_Value,
         CAST(sum(Stock_MRP_Value) AS DECIMAL(18,2)) AS Stock_MRP_Value,
         CASE WHEN sum(Stock_Qty) <> 0
              THEN CAST(sum(Stock_Cost_Value) AS DOUBLE) / CAST(sum(Stock_Qty) AS DOUBLE) END AS Unit_Cost
  FROM clean GROUP BY Report_Month, Account_Name, Store_Code, Product_Code
),
fact AS (
  SELECT Account_Name, Store_Code, Product_Code, {_month('Report_Month')} AS Date,
         Stock_Qty, Stock_Cost_Value, Stock_MRP_Value, Unit_Cost
  FROM staging
),
store_first AS (
  SELECT * FROM (
    SELECT Store_Code, Store_Name, Account_Name, State, City,
           row_number() OVER (PARTITION BY Store_Code
                              ORDER BY Report_Month, Account_Name, Store_Name NULLS LAST, file_id, row_no) AS rn
    FROM clean) WHERE rn = 1
),
store_pin AS (
  SELECT Store_Code, Pincode FROM (
    SELECT Store_Code, Pincode,
           row_number() OVER (PARTITION BY Store_Code ORDER BY count(*) DESC, Pincode) AS rn
    FROM clean WHERE Pincode IS NOT NULL GROUP BY Store_Code, Pincode) WHERE rn = 1
),
dim_store AS (
  SELECT f.Store_Code, f.Store_Name, f.Account_Name, f.State, f.City, p.Pincode
  FROM store_first f LEFT JOIN store_pin p ON f.Store_Code IS NOT DISTINCT FROM p.Store_Code
),
dim_product AS (
  SELECT f.Product_Code, f.Product_Name, f.Category, f.Manufacturer_Name, cm.Clean_Therapy_Area FROM (
    SELECT * FROM (
      SELECT Product_Code, Product_Name, Category, Manufacturer_Name,
             row_number() OVER (PARTITION BY Product_Code
                                ORDER BY Report_Month, Account_Name, Store_Name NULLS LAST, file_id, row_no) AS rn
      FROM clean) WHERE rn = 1) f
  LEFT JOIN category_map cm ON f.Category = cm.Category
),
dim_date AS (
  SELECT Report_Month, {_month('Report_Month')} AS Date,
         strftime({_month('Report_Month')}, '%B') AS Month_Name,
         CAST(month({_month('Report_Month')}) AS INTEGER) AS Month_Number,
         CAST(year({_month('Report_Month')}) AS INTEGER) AS Year,
         strftime({_month('Report_Month')}, '%b %Y') AS Month_Year,
         CAST(year({_month('Report_Month')}) * 100 + month({_month('Report_Month')}) AS INTEGER) AS Month_Year_Sort
  FROM (SELECT DISTINCT Report_Month FROM staging)
),
ef AS (
  SELECT f.*, f.Account_Name AS Fact_Account, s.Account_Name AS Store_Account, s.Store_Name, s.State, s.City,
         s.Pincode, p.Product_Name, p.Category, p.Manufacturer_Name, p.Clean_Therapy_Area
  FROM fact f
  LEFT JOIN dim_store s ON f.Store_Code IS NOT DISTINCT FROM s.Store_Code
  LEFT JOIN dim_product p ON f.Product_Code IS NOT DISTINCT FROM p.Product_Code
),
pairs AS (
  SELECT Date, Store_Code, Product_Code, sum(Stock_Cost_Value) AS v, sum(Stock_Qty) AS q
  FROM fact GROUP BY Date, Store_Code, Product_Code
),
cur_pairs AS (SELECT p.* FROM pairs p JOIN dim_date d ON p.Date = d.Date),
prev_pairs AS (
  SELECT d.Date, p.Store_Code, p.Product_Code, p.v, p.q
  FROM pairs p JOIN dim_date d ON p.Date = CAST(d.Date - INTERVAL 1 MONTH AS DATE)
),
movement AS (
  SELECT coalesce(c.Date, p.Date) AS Date,
         coalesce(c.Store_Code, p.Store_Code) AS Store_Code,
         coalesce(c.Product_Code, p.Product_Code) AS Product_Code,
         CAST(c.v AS DECIMAL(28,2)) AS value, CAST(p.v AS DECIMAL(28,2)) AS prior_value,
         CAST(coalesce(c.v, 0) - coalesce(p.v, 0) AS DECIMAL(28,2)) AS delta,
         CASE WHEN p.v <> 0 THEN CAST(coalesce(c.v, 0) - coalesce(p.v, 0) AS DOUBLE) / CAST(p.v AS DOUBLE) END
           AS delta_pct,
         CAST(c.q AS DECIMAL(28,2)) AS qty, CAST(p.q AS DECIMAL(28,2)) AS prior_qty,
         CASE WHEN coalesce(c.q, 0) = coalesce(p.q, 0) AND p.v IS NOT NULL THEN 'Dead' ELSE 'Moving' END AS flag
  FROM cur_pairs c FULL OUTER JOIN prev_pairs p
    ON c.Date = p.Date AND c.Store_Code IS NOT DISTINCT FROM p.Store_Code
   AND c.Product_Code IS NOT DISTINCT FROM p.Product_Code
),
abc AS (
  SELECT Date, Product_Name, value,
         CAST(rank() OVER (PARTITION BY Date ORDER BY value DESC) AS INTEGER) AS rank,
         CASE WHEN total > 0 THEN CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) END AS cum_share,
         CASE WHEN total <= 0 THEN NULL WHEN cum * 100 <= total * 80 THEN 'A'
              WHEN cum * 100 <= total * 95 THEN 'B' ELSE 'C' END AS abc
  FROM (
    SELECT Date, Product_Name, value,
           sum(value) OVER (PARTITION BY Date ORDER BY value DESC
                            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
           sum(value) OVER (PARTITION BY Date) AS total
    FROM (SELECT Date, Product_Name, CAST(sum(Stock_Cost_Value) AS DECIMAL(28,2)) AS value
          FROM ef GROUP BY Date, Product_Name))
)"""
)


def _with(ctes: str, body: str) -> str:
    """A statement over shared CTEs; a body starting with ',' adds its own CTEs."""
    sep = "" if body.startswith(",") else "\n"
    return f"WITH {ctes}{sep}{body}"


CONFORM_STOCK_FEEDS_SQL = _with(CONFORMED_CTES, "SELECT * FROM conformed")

_LAYOUT_COLS = (
    "file_id, row_no, Store_Code, Store_Name, Pincode, State, City, Product_Code, Product_Name, "
    "Category, Manufacturer_Name, Stock_Qty, Stock_Cost_Value, Stock_MRP_Value, Unit_Cost"
)
CONFORM_LAYOUT_A_SQL = _with(
    CONFORMED_CTES, f"SELECT {_LAYOUT_COLS} FROM conformed WHERE (file_id, row_no) IN (SELECT (file_id, row_no) FROM lines_a)"
)
CONFORM_LAYOUT_B_SQL = _with(
    CONFORMED_CTES, f"SELECT {_LAYOUT_COLS} FROM conformed WHERE (file_id, row_no) IN (SELECT (file_id, row_no) FROM lines_b)"
)
CONFORM_LAYOUT_C_SQL = _with(
    CONFORMED_CTES, f"SELECT {_LAYOUT_COLS} FROM conformed WHERE (file_id, row_no) IN (SELECT (file_id, row_no) FROM lines_c)"
)
STORE_GEO_ENRICHMENT_SQL = _with(CONFORMED_CTES, "SELECT * FROM geo")

LOAD_ROW_COUNTS_SQL = _with(
    CONFORMED_CTES,
    """SELECT Report_Month, Account_Name, count(*) AS rows, CAST(sum(Stock_Cost_Value) AS DECIMAL(28,2)) AS cost
FROM conformed GROUP BY GROUPING SETS ((Report_Month, Account_Name), ())""",
)

MAIN_CLEAN_SQL = _with(MODEL_CTES, "SELECT * FROM clean")
QUARANTINE_NEGATIVE_SQL = _with(MODEL_CTES, "SELECT * FROM quarantine")
FACT_STAGING_SQL = _with(MODEL_CTES, "SELECT * FROM staging")
FACT_SQL = _with(MODEL_CTES, "SELECT * FROM fact")
DIM_STORE_SQL = _with(MODEL_CTES, "SELECT * FROM dim_store")
DIM_PRODUCT_SQL = _with(MODEL_CTES, "SELECT * FROM dim_product")
DIM_DATE_SQL = _with(MODEL_CTES, "SELECT * FROM dim_date")

CATEGORY_COUNTS_SQL = _with(
    MODEL_CTES,
    """SELECT c.Category, c.Row_Count, c.Total_Stock_Cost_Value, cm.Clean_Therapy_Area FROM (
  SELECT Category, count(*) AS Row_Count, CAST(sum(Stock_Cost_Value) AS DECIMAL(28,2)) AS Total_Stock_Cost_Value
  FROM clean GROUP BY Category) c LEFT JOIN category_map cm ON c.Category = cm.Category""",
)

UNMAPPED_CATEGORIES_SQL = _with(
    MODEL_CTES,
    """SELECT Category, count(*) AS Row_Count, CAST(sum(Stock_Cost_Value) AS DECIMAL(28,2)) AS Total_Stock_Cost_Value
FROM clean c
WHERE NOT EXISTS (SELECT 1 FROM category_map cm
                  WHERE cm.Category = c.Category AND cm.Clean_Therapy_Area IS NOT NULL)
GROUP BY Category""",
)

RECONCILE_MODEL_SQL = _with(
    MODEL_CTES,
    """SELECT CAST(r.raw_cost AS DECIMAL(28,2)) AS raw_cost, CAST(f.fact_cost AS DECIMAL(28,2)) AS fact_cost,
       CAST(r.quarantine_cost AS DECIMAL(28,2)) AS quarantine_cost,
       CAST(round(r.raw_cost - (f.fact_cost + r.quarantine_cost), 2) AS DECIMAL(28,2)) AS difference,
       r.raw_rows, r.clean_rows, r.quarantine_rows, f.fact_rows,
       CASE WHEN round(r.raw_cost - (f.fact_cost + r.quarantine_cost), 2) = 0 THEN 'OK' ELSE 'MISMATCH' END AS status
FROM (SELECT coalesce(sum(Stock_Cost_Value), 0) AS raw_cost,
             coalesce(sum(CASE WHEN Stock_Qty < 0 THEN Stock_Cost_Value END), 0) AS quarantine_cost,
             count(*) AS raw_rows, count(*) FILTER (WHERE Stock_Qty >= 0) AS clean_rows,
             count(*) FILTER (WHERE Stock_Qty < 0) AS quarantine_rows FROM conformed) r,
     (SELECT coalesce(sum(Stock_Cost_Value), 0) AS fact_cost, count(*) AS fact_rows FROM fact) f""",
)

MONTHLY_TOTALS_SQL = _with(
    MODEL_CTES,
    """SELECT Date, CAST(sum(Stock_Cost_Value) AS DECIMAL(28,2)) AS total_cost,
       CAST(sum(Stock_MRP_Value) AS DECIMAL(28,2)) AS total_mrp,
       CAST(sum(Stock_Cost_Value) AS DOUBLE) / 10000000.0 AS total_cost_crore,
       CAST(sum(Stock_Qty) AS DECIMAL(28,2)) AS total_qty,
       count(DISTINCT Product_Code) AS distinct_skus, count(DISTINCT Store_Code) AS distinct_stores,
       CAST(sum(Stock_Cost_Value) AS DOUBLE) / nullif(count(DISTINCT Store_Code), 0) AS avg_value_per_store
FROM fact GROUP BY Date""",
)

ACCOUNT_MONTH_TOTALS_SQL = _with(
    MODEL_CTES,
    """SELECT Date, Store_Account AS Account_Name, CAST(sum(Stock_Cost_Value) AS DECIMAL(28,2)) AS cost,
       CAST(sum(Stock_Qty) AS DECIMAL(28,2)) AS qty, count(DISTINCT Product_Code) AS skus,
       count(DISTINCT Store_Code) AS stores
FROM ef GROUP BY Date, Store_Account""",
)

EXECUTIVE_KPIS_SQL = _with(
    MODEL_CTES,
    """SELECT Date, CAST(sum(Stock_Cost_Value) AS DOUBLE) / 10000000.0 AS cost_crore,
       format('{:,.2f}', round(CAST(sum(Stock_Cost_Value) AS DECIMAL(38,10)) / 10000000, 2)) || ' Cr' AS cost_crore_label,
       CAST(sum(Stock_Qty) AS DECIMAL(28,2)) AS total_qty,
       count(DISTINCT Product_Code) AS distinct_skus, count(DISTINCT Store_Code) AS distinct_stores
FROM ef GROUP BY Date""",
)

STORE_COVERAGE_SQL = _with(
    MODEL_CTES,
    """SELECT d.Date, a.Account_Name, a.n AS store_universe,
       coalesce(w.n, 0) AS stores_with_inventory,
       CAST(coalesce(w.n, 0) AS DOUBLE) / nullif(a.n, 0) AS coverage
FROM dim_date d
CROSS JOIN (SELECT Account_Name, count(*) AS n FROM dim_store GROUP BY Account_Name) a
LEFT JOIN (SELECT Date, Store_Account, count(DISTINCT Store_Code) AS n FROM ef WHERE Stock_Qty > 0
           GROUP BY Date, Store_Account) w
  ON w.Date = d.Date AND w.Store_Account IS NOT DISTINCT FROM a.Account_Name""",
)

MOM_MOVEMENT_SQL = _with(MODEL_CTES, "SELECT * FROM movement")

MOVEMENT_BY_MONTH_SQL = _with(
    MODEL_CTES,
    """SELECT d.Date, CAST(c.v AS DECIMAL(28,2)) AS value, CAST(p.v AS DECIMAL(28,2)) AS prior_value,
       CAST(c.v - coalesce(p.v, 0) AS DECIMAL(28,2)) AS delta
FROM dim_date d
LEFT JOIN (SELECT Date, sum(Stock_Cost_Value) AS v FROM fact GROUP BY Date) c ON c.Date = d.Date
LEFT JOIN (SELECT Date, sum(Stock_Cost_Value) AS v FROM fact GROUP BY Date) p
  ON p.Date = CAST(d.Date - INTERVAL 1 MONTH AS DATE)""",
)

MOVEMENT_BY_THERAPY_SQL = _with(
    MODEL_CTES,
    """, t AS (SELECT Date, Clean_Therapy_Area, sum(Stock_Cost_Value) AS v FROM ef GROUP BY Date, Clean_Therapy_Area),
cur AS (SELECT t.* FROM t JOIN dim_date d ON t.Date = d.Date),
prev AS (SELECT d.Date, t.Clean_Therapy_Area, t.v FROM t JOIN dim_date d ON t.Date = CAST(d.Date - INTERVAL 1 MONTH AS DATE))
SELECT coalesce(c.Date, p.Date) AS Date, coalesce(c.Clean_Therapy_Area, p.Clean_Therapy_Area) AS Clean_Therapy_Area,
       CAST(c.v AS DECIMAL(28,2)) AS value, CAST(p.v AS DECIMAL(28,2)) AS prior_value,
       CAST(coalesce(c.v, 0) - coalesce(p.v, 0) AS DECIMAL(28,2)) AS delta
FROM cur c FULL OUTER JOIN prev p
  ON c.Date = p.Date AND c.Clean_Therapy_Area IS NOT DISTINCT FROM p.Clean_Therapy_Area""",
)

DEAD_STOCK_LIST_SQL = _with(
    MODEL_CTES,
    """SELECT m.Date, m.Store_Code, m.Product_Code, s.Store_Name, p.Product_Name, m.qty, m.value
FROM movement m
LEFT JOIN dim_store s ON m.Store_Code IS NOT DISTINCT FROM s.Store_Code
LEFT JOIN dim_product p ON m.Product_Code IS NOT DISTINCT FROM p.Product_Code
WHERE m.flag = 'Dead'""",
)

L3M_COMPARISON_SQL = _with(
    MODEL_CTES,
    """, mv AS (SELECT Date, Store_Account AS Account_Name, sum(Stock_Cost_Value) AS v FROM ef GROUP BY Date, Store_Account),
accts AS (SELECT DISTINCT Account_Name FROM mv),
grid AS (
  SELECT d.Date, a.Account_Name, c.v AS value,
         (SELECT avg(CAST(h.v AS DOUBLE)) FROM mv h
          WHERE h.Account_Name IS NOT DISTINCT FROM a.Account_Name
            AND h.Date >= CAST(d.Date - INTERVAL 3 MONTH AS DATE) AND h.Date < d.Date) AS l3m_avg
  FROM dim_date d CROSS JOIN accts a
  LEFT JOIN mv c ON c.Date = d.Date AND c.Account_Name IS NOT DISTINCT FROM a.Account_Name)
SELECT Date, Account_Name, CAST(value AS DECIMAL(28,2)) AS value, l3m_avg,
       CASE WHEN l3m_avg <> 0 THEN (coalesce(CAST(value AS DOUBLE), 0) - l3m_avg) / l3m_avg END AS vs_l3m
FROM grid WHERE value IS NOT NULL OR l3m_avg IS NOT NULL""",
)

ABC_CLASSIFICATION_SQL = _with(MODEL_CTES, "SELECT * FROM abc")
TOP_PRODUCTS_SQL = _with(MODEL_CTES, "SELECT * FROM abc WHERE rank <= 20")

GAINERS_DECLINERS_SQL = _with(
    MODEL_CTES,
    """SELECT m.Date, m.direction, m.Store_Code, m.Product_Code, s.Store_Name, p.Product_Name, m.delta, m.delta_pct
FROM (
  SELECT *, 'gainer' AS direction FROM movement g
  WHERE delta > 0 AND (SELECT count(*) FROM movement o WHERE o.Date = g.Date AND o.delta > g.delta) < 10
  UNION ALL
  SELECT *, 'decliner' AS direction FROM movement g
  WHERE delta < 0 AND (SELECT count(*) FROM movement o WHERE o.Date = g.Date AND o.delta < g.delta) < 10) m
LEFT JOIN dim_store s ON m.Store_Code IS NOT DISTINCT FROM s.Store_Code
LEFT JOIN dim_product p ON m.Product_Code IS NOT DISTINCT FROM p.Product_Code""",
)

VALUE_BY_STATE_SQL = _with(
    MODEL_CTES, "SELECT Date, State, CAST(sum(Stock_Cost_Value) AS DECIMAL(28,2)) AS value FROM ef GROUP BY Date, State"
)
VALUE_BY_CITY_SQL = _with(
    MODEL_CTES,
    """SELECT Date, State, City, CAST(sum(Stock_Cost_Value) AS DECIMAL(28,2)) AS value,
       count(DISTINCT Store_Code) AS stores FROM ef GROUP BY Date, State, City""",
)
STORE_VALUE_BY_ACCOUNT_SQL = _with(
    MODEL_CTES,
    """SELECT Date, Store_Account AS Account_Name, Store_Name, CAST(sum(Stock_Cost_Value) AS DECIMAL(28,2)) AS value
FROM ef GROUP BY Date, Store_Account, Store_Name""",
)

VALUE_SHARE_BY_ACCOUNT_THERAPY_SQL = _with(
    MODEL_CTES,
    """SELECT Date, Account_Name, Clean_Therapy_Area, value,
       CASE WHEN sum(value) OVER (PARTITION BY Date) <> 0
            THEN CAST(value AS DOUBLE) / CAST(sum(value) OVER (PARTITION BY Date) AS DOUBLE) END AS share
FROM (SELECT Date, Store_Account AS Account_Name, Clean_Therapy_Area,
             CAST(sum(Stock_Cost_Value) AS DECIMAL(28,2)) AS value
      FROM ef GROUP BY Date, Store_Account, Clean_Therapy_Area)""",
)

MANUFACTURER_VALUE_SHARE_SQL = _with(
    MODEL_CTES,
    """SELECT Date, Manufacturer_Name, value,
       CASE WHEN sum(value) OVER (PARTITION BY Date) <> 0
            THEN CAST(value AS DOUBLE) / CAST(sum(value) OVER (PARTITION BY Date) AS DOUBLE) END AS share,
       CAST(rank() OVER (PARTITION BY Date ORDER BY value DESC) AS INTEGER) AS rank
FROM (SELECT Date, Manufacturer_Name, CAST(sum(Stock_Cost_Value) AS DECIMAL(28,2)) AS value
      FROM ef GROUP BY Date, Manufacturer_Name)""",
)

ACCOUNT_THERAPY_MATRIX_SQL = _with(
    MODEL_CTES,
    """, lv AS (
  SELECT Date, 0 AS level, Store_Account AS Account_Name, Clean_Therapy_Area, sum(Stock_Cost_Value) AS value
  FROM ef GROUP BY Date, Store_Account, Clean_Therapy_Area
  UNION ALL
  SELECT Date, 1, Store_Account, NULL, sum(Stock_Cost_Value) FROM ef GROUP BY Date, Store_Account
  UNION ALL
  SELECT Date, 2, NULL, NULL, sum(Stock_Cost_Value) FROM ef GROUP BY Date)
SELECT l.Date, CAST(l.level AS INTEGER) AS level, l.Account_Name, l.Clean_Therapy_Area,
       CAST(l.value AS DECIMAL(28,2)) AS value,
       CASE WHEN t.value <> 0 THEN CAST(l.value AS DOUBLE) / CAST(t.value AS DOUBLE) END AS share
FROM lv l JOIN lv t ON t.Date = l.Date AND t.level = 2""",
)

GEO_ROLLUP_SQL = _with(
    MODEL_CTES,
    """SELECT Date, 0 AS level, State, City, Store_Name, CAST(sum(Stock_Cost_Value) AS DECIMAL(28,2)) AS value,
       count(DISTINCT Store_Code) AS stores FROM ef GROUP BY Date, State, City, Store_Name
UNION ALL
SELECT Date, 1, State, City, NULL, CAST(sum(Stock_Cost_Value) AS DECIMAL(28,2)), count(DISTINCT Store_Code)
FROM ef GROUP BY Date, State, City
UNION ALL
SELECT Date, 2, State, NULL, NULL, CAST(sum(Stock_Cost_Value) AS DECIMAL(28,2)), count(DISTINCT Store_Code)
FROM ef GROUP BY Date, State
UNION ALL
SELECT Date, 3, NULL, NULL, NULL, CAST(sum(Stock_Cost_Value) AS DECIMAL(28,2)), count(DISTINCT Store_Code)
FROM ef GROUP BY Date""",
)

PRODUCT_ROLLUP_SQL = _with(
    MODEL_CTES,
    """SELECT Date, 0 AS level, Clean_Therapy_Area, Product_Name, CAST(sum(Stock_Cost_Value) AS DECIMAL(28,2)) AS value,
       count(DISTINCT Product_Code) AS skus FROM ef GROUP BY Date, Clean_Therapy_Area, Product_Name
UNION ALL
SELECT Date, 1, Clean_Therapy_Area, NULL, CAST(sum(Stock_Cost_Value) AS DECIMAL(28,2)), count(DISTINCT Product_Code)
FROM ef GROUP BY Date, Clean_Therapy_Area
UNION ALL
SELECT Date, 2, NULL, NULL, CAST(sum(Stock_Cost_Value) AS DECIMAL(28,2)), count(DISTINCT Product_Code)
FROM ef GROUP BY Date""",
)

ZERO_STOCK_SUMMARY_SQL = _with(
    MODEL_CTES,
    """SELECT Date, Account_Name, count(*) FILTER (WHERE Stock_Qty = 0) AS zero_rows,
       count(*) FILTER (WHERE Stock_Qty = 0 AND Stock_Cost_Value <> 0) AS zero_rows_with_cost,
       CAST(coalesce(sum(Stock_Cost_Value) FILTER (WHERE Stock_Qty = 0), 0) AS DECIMAL(28,2)) AS cost_at_zero
FROM fact GROUP BY Date, Account_Name""",
)

DATA_QUALITY_SUMMARY_SQL = _with(
    MODEL_CTES,
    """SELECT (SELECT count(*) FROM ef WHERE Pincode IS NULL) AS rows_null_pincode,
       (SELECT count(*) FROM ef WHERE Clean_Therapy_Area IS NULL) AS rows_unmapped_category,
       (SELECT count(*) FROM quarantine) AS quarantined_rows,
       (SELECT CAST(coalesce(sum(Stock_Cost_Value), 0) AS DECIMAL(28,2)) FROM quarantine) AS quarantined_value""",
)

QUARANTINE_PROFILE_SQL = _with(
    MODEL_CTES,
    """SELECT Store_Code, Product_Code, count(*) AS rows, CAST(sum(Stock_Qty) AS DECIMAL(28,2)) AS qty,
       CAST(sum(Stock_Cost_Value) AS DECIMAL(28,2)) AS cost, count(DISTINCT Report_Month) AS months
FROM quarantine GROUP BY Store_Code, Product_Code""",
)

STORE_CODE_CONFLICTS_SQL = _with(
    CONFORMED_CTES,
    """SELECT Store_Code, list_sort(list(DISTINCT Account_Name)) AS accounts, count(*) AS rows,
       CAST(sum(Stock_Cost_Value) AS DECIMAL(28,2)) AS cost
FROM conformed GROUP BY Store_Code HAVING count(DISTINCT Account_Name) >= 2""",
)

SKU_REKEY_FACT_SQL = _with(
    MODEL_CTES,
    f""", sku AS (SELECT {_t('Product_Code')} AS code, min(SKU_No) AS SKU_No FROM sku_reference GROUP BY 1)
SELECT f.Date, f.Store_Code, coalesce(s.SKU_No, 'SKU Not Found') AS SKU_No,
       CAST(sum(f.Stock_Qty) AS DECIMAL(28,2)) AS Stock_Qty, CAST(sum(f.Stock_Cost_Value) AS DECIMAL(28,2)) AS Stock_Cost_Value
FROM fact f LEFT JOIN sku s ON regexp_replace(f.Product_Code, '[.]0$', '') = s.code
GROUP BY f.Date, f.Store_Code, coalesce(s.SKU_No, 'SKU Not Found')""",
)

NEW_VANISHED_COUNTS_SQL = _with(
    MODEL_CTES,
    """SELECT Date, count(*) FILTER (WHERE prior_value IS NULL) AS new_pairs,
       count(*) FILTER (WHERE value IS NULL) AS vanished_pairs,
       count(*) FILTER (WHERE value IS NOT NULL AND prior_value IS NOT NULL) AS continuing_pairs,
       CAST(coalesce(sum(value) FILTER (WHERE prior_value IS NULL), 0) AS DECIMAL(28,2)) AS new_value,
       CAST(coalesce(sum(prior_value) FILTER (WHERE value IS NULL), 0) AS DECIMAL(28,2)) AS vanished_value
FROM movement GROUP BY Date""",
)

KEYWORD_CITY_STATE_SQL = _with(
    CONFORMED_CTES,
    """, names AS (SELECT DISTINCT upper(Store_Name) AS Store_Name FROM conformed WHERE Store_Name IS NOT NULL),
best AS (
  SELECT n.Store_Name, k.keyword, k.city, k.state,
         row_number() OVER (PARTITION BY n.Store_Name ORDER BY k.priority) AS rn
  FROM names n JOIN city_keywords k ON contains(n.Store_Name, k.keyword))
SELECT n.Store_Name, coalesce(b.city, 'OTHER') AS city, coalesce(b.state, 'MAHARASHTRA') AS state,
       b.keyword AS matched_keyword
FROM names n LEFT JOIN best b ON b.Store_Name = n.Store_Name AND b.rn = 1""",
)

LATE_FILE_REPORT_SQL = f"""SELECT file_id, account_name, file_name, {_month('report_month')} AS month,
       CAST(floor((epoch(received_at) - epoch(CAST(CAST({_month('report_month')} + INTERVAL 1 MONTH AS DATE) AS TIMESTAMPTZ))) / 86400) AS INTEGER) AS days_late,
       CAST(row_number() OVER (PARTITION BY account_name, file_name ORDER BY received_at, file_id) AS INTEGER) AS version,
       row_number() OVER (PARTITION BY account_name, file_name ORDER BY received_at DESC, file_id DESC) = 1 AS effective
FROM stock_files"""


_SEQ_ORDER = "Report_Month, Account_Name, Store_Name NULLS LAST, file_id, row_no"
_EXPORT_COLS = (
    "Report_Month, Account_Name, Store_Code, Store_Name, Pincode, State, City, Product_Code, Product_Name, "
    "Category, Manufacturer_Name, Stock_Qty, Stock_Cost_Value, Stock_MRP_Value, Unit_Cost"
)
EXPORT_CONFORMED_CSV_SQL = _with(
    CONFORMED_CTES, f"SELECT row_number() OVER (ORDER BY {_SEQ_ORDER}) AS seq, {_EXPORT_COLS} FROM conformed"
)
PREVIEW_CONFORMED_ROWS_SQL = _with(
    CONFORMED_CTES,
    f"""SELECT * FROM (SELECT row_number() OVER (ORDER BY {_SEQ_ORDER}) AS seq, {_EXPORT_COLS} FROM conformed)
WHERE seq <= 50000""",
)

_LINE_COUNTS = """line_counts AS (
  SELECT file_id, count(*) AS rows FROM (
    SELECT DISTINCT file_id, row_no FROM stock_rows_a UNION SELECT DISTINCT file_id, row_no FROM stock_rows_b
    UNION SELECT DISTINCT file_id, row_no FROM stock_rows_c) GROUP BY file_id)"""

SUPERSEDED_FILE_REPORT_SQL = f"""WITH {_LINE_COUNTS},
v AS (SELECT *, row_number() OVER (PARTITION BY account_name, file_name ORDER BY received_at DESC, file_id DESC) AS rn
      FROM stock_files)
SELECT o.file_id, o.file_name, o.account_name, n.file_id AS replaced_by,
       coalesce(co.rows, 0) AS old_rows, coalesce(cn.rows, 0) AS new_rows,
       CAST(floor((epoch(n.received_at) - epoch(o.received_at)) / 86400) AS INTEGER) AS delay_days
FROM v o JOIN v n ON o.account_name = n.account_name AND o.file_name = n.file_name AND n.rn = 1
LEFT JOIN line_counts co ON co.file_id = o.file_id
LEFT JOIN line_counts cn ON cn.file_id = n.file_id
WHERE o.rn > 1"""

_MONTH_OK = (
    "regexp_full_match(report_month, '(January|February|March|April|May|June|July|August|September|October|"
    "November|December|Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}')"
)


def _count_header(name: str) -> str:
    return f"len(list_filter(list_transform(header, lambda h: {_t('h')}), lambda h: h = '{name}'))"


_MISSING = {
    "A": [("c_br_code", 1), ("c_name", 2), ("c_item_code", 1), ("n_bal_qty", 1), ("n_pur_amt", 1), ("n_mrp_amt", 1)],
    "B": [("StoreId", 1), ("StoreName", 1), ("ProductId", 1), ("AvailableQty", 1), ("Cost_Value_E_Tax", 1)],
    "C": [("brcode", 1), ("brname", 1), ("i_code", 1), ("i_name", 1), ("StkQty", 1), ("StkValue", 1)],
}


def _missing_sql() -> str:
    parts = []
    for layout, cols in _MISSING.items():
        cond = " OR ".join(f"{_count_header(n)} < {k}" for n, k in cols)
        parts.append(f"(layout = '{layout}' AND ({cond}))")
    return " OR ".join(parts)


VALIDATE_STOCK_FILES_SQL = f"""WITH {_LINE_COUNTS}
SELECT * FROM (
  SELECT f.file_id, f.file_name, f.account_name,
         CASE WHEN NOT coalesce({_MONTH_OK}, false) THEN 'bad_month'
              WHEN (layout = 'A' AND coalesce(sheet_name, '') <> 'Sheet1')
                OR (layout = 'B' AND coalesce({_t('sheet_name')}, '') <> 'Store_SOH') THEN 'wrong_sheet'
              WHEN {_missing_sql()} THEN 'missing_columns'
              WHEN coalesce(c.rows, 0) = 0 THEN 'empty' END AS problem,
         coalesce(c.rows, 0) AS rows
  FROM stock_files f LEFT JOIN line_counts c ON c.file_id = f.file_id)
WHERE problem IS NOT NULL"""

LOOKUP_KEY_CHECK_SQL = f"""SELECT 'store_map' AS lookup, concat_ws('|', {_code_key('branch')}, {_name_key('BR_Name')}) AS key,
       count(*) AS rows, min(row_no) AS kept_row_no
FROM store_map WHERE lower({_t('Chain_Name')}) = 'orvita health' GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'store_geo_supplement', {_code_key(_nt('Store_Code'))}, count(*), min(row_no)
FROM store_geo_supplement GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'pincode_master', {_t('Pin_Code')}, count(*), min(row_no) FROM pincode_master GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'category_map', Category, count(*), CAST(NULL AS BIGINT) FROM category_map GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'sku_reference', {_t('Product_Code')}, count(*), CAST(NULL AS BIGINT) FROM sku_reference GROUP BY 2 HAVING count(*) > 1"""

SPOT_CHECK_SQL = _with(
    MODEL_CTES,
    f""", raw AS (
  SELECT Store_Code, Product_Code, {_month('Report_Month')} AS d, count(*) AS raw_rows,
         sum(Stock_Qty) AS raw_qty, sum(Stock_Cost_Value) AS raw_cost
  FROM conformed GROUP BY 1, 2, 3),
fa AS (SELECT Store_Code, Product_Code, Date AS d, sum(Stock_Qty) AS fq, sum(Stock_Cost_Value) AS fc FROM fact GROUP BY 1, 2, 3)
SELECT coalesce(r.Store_Code, f.Store_Code) AS Store_Code, coalesce(r.Product_Code, f.Product_Code) AS Product_Code,
       strftime(coalesce(r.d, f.d), '%B %Y') AS Report_Month, coalesce(r.raw_rows, 0) AS raw_rows,
       CAST(r.raw_qty AS DECIMAL(28,2)) AS raw_qty, CAST(r.raw_cost AS DECIMAL(28,2)) AS raw_cost,
       CAST(f.fq AS DECIMAL(28,2)) AS fact_qty, CAST(f.fc AS DECIMAL(28,2)) AS fact_cost,
       CAST(coalesce(r.raw_cost, 0) - coalesce(f.fc, 0) AS DECIMAL(28,2)) AS diff_cost
FROM raw r FULL OUTER JOIN fa f
  ON r.d = f.d AND r.Store_Code IS NOT DISTINCT FROM f.Store_Code AND r.Product_Code IS NOT DISTINCT FROM f.Product_Code""",
)

MISSING_STORE_SNAPSHOTS_SQL = _with(
    MODEL_CTES,
    """, sm AS (SELECT Date, Store_Code, Store_Account AS Account_Name, sum(Stock_Cost_Value) AS cost
           FROM ef GROUP BY 1, 2, 3),
am AS (SELECT DISTINCT Date, Account_Name FROM sm)
SELECT a.Date, p.Store_Code, p.Account_Name, CAST(p.cost AS DECIMAL(28,2)) AS last_cost
FROM sm p JOIN am a ON a.Date = CAST(p.Date + INTERVAL 1 MONTH AS DATE) AND a.Account_Name IS NOT DISTINCT FROM p.Account_Name
WHERE NOT EXISTS (SELECT 1 FROM sm c WHERE c.Date = a.Date AND c.Store_Code IS NOT DISTINCT FROM p.Store_Code)""",
)

DEAD_STOCK_STREAKS_SQL = _with(
    MODEL_CTES,
    """, p AS (SELECT Store_Code, Product_Code, Date, year(Date) * 12 + month(Date) AS mi,
                  CAST(q AS DECIMAL(28,2)) AS qty, CAST(v AS DECIMAL(28,2)) AS value FROM pairs),
s AS (SELECT *, CASE WHEN lag(mi) OVER w = mi - 1 AND lag(qty) OVER w = qty THEN 0 ELSE 1 END AS st
      FROM p WINDOW w AS (PARTITION BY Store_Code, Product_Code ORDER BY mi)),
r AS (SELECT *, sum(st) OVER (PARTITION BY Store_Code, Product_Code ORDER BY mi) AS run FROM s)
SELECT Store_Code, Product_Code, min(Date) AS start_date, max(Date) AS end_date, CAST(count(*) AS INTEGER) AS months,
       any_value(qty) AS qty, arg_max(value, mi) AS last_value
FROM r GROUP BY Store_Code, Product_Code, run HAVING count(*) >= 2""",
)

ABC_CLASS_MIGRATION_SQL = _with(
    MODEL_CTES,
    """, months AS (SELECT d.Date FROM dim_date d JOIN dim_date p ON p.Date = CAST(d.Date - INTERVAL 1 MONTH AS DATE)),
names AS (
  SELECT m.Date, a.Product_Name FROM months m JOIN abc a ON a.Date = m.Date
  UNION
  SELECT m.Date, a.Product_Name FROM months m JOIN abc a ON a.Date = CAST(m.Date - INTERVAL 1 MONTH AS DATE))
SELECT n.Date, coalesce(p.abc, 'NONE') AS from_class, coalesce(c.abc, 'NONE') AS to_class, count(*) AS products,
       CAST(coalesce(sum(c.value), 0) AS DECIMAL(28,2)) AS value
FROM names n
LEFT JOIN abc c ON c.Date = n.Date AND c.Product_Name IS NOT DISTINCT FROM n.Product_Name
LEFT JOIN abc p ON p.Date = CAST(n.Date - INTERVAL 1 MONTH AS DATE) AND p.Product_Name IS NOT DISTINCT FROM n.Product_Name
GROUP BY 1, 2, 3""",
)

CHAIN_SCORECARD_SQL = _with(
    MODEL_CTES,
    """, accts AS (SELECT Account_Name, count(*) AS n FROM dim_store GROUP BY 1),
cost AS (SELECT Date, Store_Account AS a, sum(Stock_Cost_Value) AS c FROM ef GROUP BY 1, 2),
stocked AS (SELECT Date, Store_Account AS a, count(DISTINCT Store_Code) AS s FROM ef WHERE Stock_Qty > 0 GROUP BY 1, 2),
dead AS (SELECT m.Date, s.Account_Name AS a, sum(m.value) AS dv FROM movement m
         JOIN dim_store s ON m.Store_Code IS NOT DISTINCT FROM s.Store_Code WHERE m.flag = 'Dead' GROUP BY 1, 2),
quar AS (SELECT """ + _month("q.Report_Month") + """ AS Date, s.Account_Name AS a, sum(q.Stock_Cost_Value) AS qc
         FROM quarantine q JOIN dim_store s ON q.Store_Code IS NOT DISTINCT FROM s.Store_Code GROUP BY 1, 2)
SELECT d.Date, x.Account_Name, CAST(coalesce(c.c, 0) AS DECIMAL(28,2)) AS cost,
       CAST(coalesce(st.s, 0) AS DOUBLE) / nullif(x.n, 0) AS coverage,
       CAST(coalesce(dd.dv, 0) AS DECIMAL(28,2)) AS dead_value,
       CASE WHEN coalesce(c.c, 0) <> 0 THEN CAST(coalesce(dd.dv, 0) AS DOUBLE) / CAST(c.c AS DOUBLE) END AS dead_share,
       CAST(coalesce(q.qc, 0) AS DECIMAL(28,2)) AS quarantined_cost
FROM dim_date d CROSS JOIN accts x
LEFT JOIN cost c ON c.Date = d.Date AND c.a IS NOT DISTINCT FROM x.Account_Name
LEFT JOIN stocked st ON st.Date = d.Date AND st.a IS NOT DISTINCT FROM x.Account_Name
LEFT JOIN dead dd ON dd.Date = d.Date AND dd.a IS NOT DISTINCT FROM x.Account_Name
LEFT JOIN quar q ON q.Date = d.Date AND q.a IS NOT DISTINCT FROM x.Account_Name""",
)

SKU_NOT_FOUND_REPORT_SQL = _with(
    MODEL_CTES,
    f""", sku AS (SELECT {_t('Product_Code')} AS code FROM sku_reference)
SELECT f.Product_Code, p.Product_Name, CAST(sum(f.Stock_Cost_Value) AS DECIMAL(28,2)) AS cost,
       count(DISTINCT f.Date) AS months
FROM fact f LEFT JOIN dim_product p ON f.Product_Code IS NOT DISTINCT FROM p.Product_Code
WHERE NOT EXISTS (SELECT 1 FROM sku s WHERE s.code = regexp_replace(f.Product_Code, '[.]0$', ''))
GROUP BY f.Product_Code, p.Product_Name""",
)

PRODUCT_NAME_CONFLICTS_SQL = _with(
    MODEL_CTES,
    """SELECT c.Product_Code,
       list_sort(list(DISTINCT c.Product_Name) FILTER (WHERE c.Product_Name IS NOT NULL)) AS names, any_value(p.Product_Name) AS first_name,
       count(DISTINCT c.Report_Month) AS months
FROM clean c LEFT JOIN dim_product p ON c.Product_Code IS NOT DISTINCT FROM p.Product_Code
GROUP BY c.Product_Code HAVING count(DISTINCT c.Product_Name) >= 2""",
)

STORE_DRILLTHROUGH_SQL = _with(
    MODEL_CTES,
    """, place AS (SELECT State, City FROM dim_store GROUP BY 1, 2
               ORDER BY count(*) DESC, State NULLS LAST, City NULLS LAST LIMIT 1),
chosen AS (SELECT s.Store_Code, s.Store_Name FROM dim_store s JOIN place p
           ON s.State IS NOT DISTINCT FROM p.State AND s.City IS NOT DISTINCT FROM p.City),
dead AS (SELECT Date, Store_Code, count(*) AS n FROM movement WHERE flag = 'Dead' GROUP BY 1, 2)
SELECT f.Date, f.Store_Code, c.Store_Name, CAST(sum(f.Stock_Cost_Value) AS DECIMAL(28,2)) AS cost,
       CAST(sum(f.Stock_Qty) AS DECIMAL(28,2)) AS qty, count(DISTINCT f.Product_Code) AS skus,
       coalesce(any_value(d.n), 0) AS dead_pairs
FROM fact f JOIN chosen c ON f.Store_Code IS NOT DISTINCT FROM c.Store_Code
LEFT JOIN dead d ON d.Date = f.Date AND d.Store_Code IS NOT DISTINCT FROM f.Store_Code
GROUP BY f.Date, f.Store_Code, c.Store_Name""",
)

CATEGORY_MAP_TEMPLATE_MERGE_SQL = _with(
    MODEL_CTES,
    """, counts AS (SELECT Category, count(*) AS Row_Count FROM clean GROUP BY Category)
SELECT m.Category, m.Clean_Therapy_Area, false AS new, c.Row_Count
FROM category_map m LEFT JOIN counts c ON c.Category = m.Category
UNION ALL
SELECT c.Category, CAST(NULL AS VARCHAR), true, c.Row_Count FROM counts c
WHERE c.Category IS NOT NULL AND NOT EXISTS (SELECT 1 FROM category_map m WHERE m.Category = c.Category)""",
)

STORE_ATTRIBUTE_HISTORY_SQL = _with(
    MODEL_CTES,
    """, firsts AS (
  SELECT * FROM (
    SELECT Store_Code, """ + _month("Report_Month") + """ AS m, Store_Name, Account_Name, State, City, Pincode,
           row_number() OVER (PARTITION BY Store_Code, Report_Month
                              ORDER BY Account_Name, Store_Name NULLS LAST, file_id, row_no) AS rn
    FROM clean) WHERE rn = 1),
flagged AS (
  SELECT *, lag(struct_pack(Store_Name, Account_Name, State, City, Pincode)) OVER w AS prev
  FROM firsts WINDOW w AS (PARTITION BY Store_Code ORDER BY m)),
starts AS (
  SELECT * FROM flagged
  WHERE prev IS NULL OR prev IS DISTINCT FROM struct_pack(Store_Name, Account_Name, State, City, Pincode))
SELECT Store_Code, m AS valid_from,
       CAST(lead(m) OVER (PARTITION BY Store_Code ORDER BY m) - INTERVAL 1 MONTH AS DATE) AS valid_to,
       Store_Name, Account_Name, State, City, Pincode
FROM starts""",
)

STREAM_RUNNING_TOTALS_SQL = _with(
    CONFORMED_CTES,
    """SELECT Report_Month, Account_Name, count(*) AS rows, CAST(sum(Stock_Cost_Value) AS DECIMAL(28,2)) AS cost
FROM conformed GROUP BY Report_Month, Account_Name""",
)

STREAM_FILE_ARRIVAL_STATUS_SQL = f"""SELECT account_name, {_month('report_month')} AS month, count(DISTINCT file_name) AS files,
       count(*) AS versions, count(*) - count(DISTINCT file_name) AS resent,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM stock_files GROUP BY 1, 2"""

_NUMERIC_CELLS = " UNION ALL ".join(
    f"SELECT file_id, '{c}' AS column_name, {c} AS cell FROM {t}"
    for t, cols in (
        ("lines_a", ("n_bal_qty", "n_pur_amt", "n_mrp_amt")),
        ("lines_b", ("AvailableQty", "Cost_Value_E_Tax", "MRP_Value")),
        ("lines_c", ("StkQty", "StkValue")),
    )
    for c in cols
)
NUMERIC_COERCION_REPORT_SQL = _with(
    CONFORMED_CTES,
    f""", cells AS ({_NUMERIC_CELLS}),
bad AS (SELECT file_id, column_name, cell, {_t('cell')} IS NULL AS blank FROM cells
        WHERE {_t('cell')} IS NULL OR NOT regexp_full_match({_t('cell')}, '{_NUM}'))
SELECT file_id, column_name, count(*) FILTER (WHERE blank) AS null_or_blank,
       count(*) FILTER (WHERE NOT blank) AS unreadable,
       coalesce(list_sort(list(DISTINCT cell) FILTER (WHERE NOT blank))[1:3], CAST([] AS VARCHAR[])) AS examples
FROM bad GROUP BY file_id, column_name""",
)


def _pos(name: str, k: int) -> str:
    return (
        f"CAST(list_filter(generate_series(0, len(header) - 1), "
        f"lambda i: {_t('header[i + 1]')} = '{name}')[{k}] AS INTEGER)"
    )


def _first_of(a: str, b: str) -> str:
    return f"CASE WHEN {_pos(a, 1)} IS NOT NULL THEN '{a}' WHEN {_pos(b, 1)} IS NOT NULL THEN '{b}' ELSE 'default' END"


RESOLVE_FILE_COLUMNS_SQL = f"""SELECT file_id, layout,
       CASE layout WHEN 'A' THEN {_pos('c_name', 1)} WHEN 'B' THEN {_pos('StoreName', 1)} WHEN 'C' THEN {_pos('brname', 1)} END AS store_name_pos,
       CASE layout WHEN 'A' THEN {_pos('c_name', 2)} WHEN 'B' THEN {_pos('ProductName', 1)} WHEN 'C' THEN {_pos('i_name', 1)} END AS product_name_pos,
       CASE layout WHEN 'A' THEN {_pos('n_bal_qty', 1)} WHEN 'B' THEN {_pos('AvailableQty', 1)} WHEN 'C' THEN {_pos('StkQty', 1)} END AS qty_pos,
       CASE layout WHEN 'A' THEN {_pos('n_bal_qty', 2)} END AS dropped_qty_pos,
       CASE layout WHEN 'A' THEN 'item_category_class_name' WHEN 'B' THEN 'AuditForm'
            WHEN 'C' THEN {_first_of('Category', 'Cat_Class_Name')} END AS category_source,
       CASE layout WHEN 'A' THEN 'c_mfac_name' WHEN 'B' THEN 'ManufacturerName'
            WHEN 'C' THEN {_first_of('Manufacturer_Name', 'MFG_GR_name')} END AS manufacturer_source
FROM stock_files"""

MRP_MARGIN_BY_ACCOUNT_SQL = _with(
    MODEL_CTES,
    """SELECT Date, Store_Account AS Account_Name, CAST(sum(Stock_Cost_Value) AS DECIMAL(28,2)) AS cost,
       CAST(sum(Stock_MRP_Value) AS DECIMAL(28,2)) AS mrp,
       CASE WHEN sum(Stock_MRP_Value) <> 0
            THEN CAST(sum(Stock_MRP_Value) - sum(Stock_Cost_Value) AS DOUBLE) / CAST(sum(Stock_MRP_Value) AS DOUBLE) END
         AS margin
FROM ef GROUP BY Date, Store_Account""",
)

DEAD_STOCK_AGING_SQL = _with(
    MODEL_CTES,
    """, d AS (SELECT * FROM movement WHERE flag = 'Dead'),
aged AS (
  SELECT d.Date, d.value,
         (SELECT count(*) FROM d e
          WHERE e.Store_Code IS NOT DISTINCT FROM d.Store_Code AND e.Product_Code IS NOT DISTINCT FROM d.Product_Code
            AND e.Date <= d.Date
            AND NOT EXISTS (
              SELECT 1 FROM dim_date g
              WHERE g.Date > e.Date AND g.Date <= d.Date
                AND NOT EXISTS (SELECT 1 FROM d h WHERE h.Date = g.Date
                                AND h.Store_Code IS NOT DISTINCT FROM d.Store_Code
                                AND h.Product_Code IS NOT DISTINCT FROM d.Product_Code))) AS age
  FROM d)
SELECT Date, CASE WHEN age >= 3 THEN '3+' ELSE CAST(age AS VARCHAR) END AS age_months, count(*) AS pairs,
       CAST(sum(value) AS DECIMAL(28,2)) AS value
FROM aged GROUP BY 1, 2""",
)

# Every statement above, by the query name it checks.
SKU_COST_BY_CHAIN_SQL = _with(
    MODEL_CTES,
    f""", sku AS (SELECT {_t('Product_Code')} AS code, min(SKU_No) AS SKU_No FROM sku_reference GROUP BY 1),
sums AS (
  SELECT Date, SKU_No, Account_Name, CAST(sum(Stock_Qty) AS DECIMAL(28,2)) AS qty, CAST(sum(Stock_Cost_Value) AS DECIMAL(28,2)) AS cost
  FROM fact f JOIN sku s ON regexp_replace(f.Product_Code, '[.]0$', '') = s.code
  WHERE SKU_No IS NOT NULL GROUP BY ALL HAVING sum(Stock_Qty) > 0),
costs AS (SELECT *, CAST(cost AS DOUBLE) / CAST(qty AS DOUBLE) AS unit_cost FROM sums)
SELECT *, min(unit_cost) OVER w AS lowest_unit_cost,
       CASE WHEN min(unit_cost) OVER w > 0 THEN unit_cost / min(unit_cost) OVER w END AS premium
FROM costs WINDOW w AS (PARTITION BY Date, SKU_No) QUALIFY count(*) OVER w >= 2""",
)

STORE_VALUE_TREND_SQL = _with(
    MODEL_CTES,
    """, stores AS (
  SELECT Date, Store_Code, Store_Account AS Account_Name, CAST(sum(Stock_Cost_Value) AS DECIMAL(28,2)) AS value FROM ef GROUP BY ALL),
medians AS (SELECT *, median(CAST(value AS DOUBLE)) OVER (PARTITION BY Date, Account_Name) AS chain_median FROM stores),
ratios AS (SELECT *, CASE WHEN chain_median <> 0 THEN CAST(value AS DOUBLE) / chain_median END AS ratio FROM medians)
SELECT r.*, p.ratio AS prior_ratio, CASE WHEN p.ratio <> 0 THEN r.ratio / p.ratio END AS ratio_change
FROM ratios r LEFT JOIN ratios p ON p.Store_Code IS NOT DISTINCT FROM r.Store_Code AND p.Date = CAST(r.Date - INTERVAL 1 MONTH AS DATE)""",
)

STOCK_TRANSFER_CANDIDATES_SQL = _with(
    MODEL_CTES,
    """, placed AS (SELECT m.*, s.Account_Name, s.State, s.City FROM movement m JOIN dim_store s ON m.Store_Code = s.Store_Code)
SELECT a.Date, a.Product_Code, a.Store_Code AS from_store, b.Store_Code AS to_store,
       a.qty AS surplus_qty, a.value AS surplus_value, b.prior_qty AS sold_out_qty
FROM placed a JOIN placed b ON a.Date = b.Date AND a.Product_Code = b.Product_Code AND a.Account_Name = b.Account_Name
 AND a.State = b.State AND a.City = b.City
WHERE a.flag = 'Dead' AND a.qty > 0 AND coalesce(b.qty, 0) = 0 AND b.prior_qty > 0 AND a.City <> 'UNASSIGNED'""",
)

SLICER_TOTALS_SQL = _with(
    MODEL_CTES,
    """, rows AS (
  SELECT m.*, s.Account_Name, s.State, p.Clean_Therapy_Area FROM movement m
  LEFT JOIN dim_store s ON m.Store_Code = s.Store_Code LEFT JOIN dim_product p ON m.Product_Code = p.Product_Code)
SELECT Date, grouping(Account_Name) = 1 AS all_accounts, Account_Name, grouping(State) = 1 AS all_states, State,
       grouping(Clean_Therapy_Area) = 1 AS all_areas, Clean_Therapy_Area,
       CAST(coalesce(sum(value), 0) AS DECIMAL(28,2)) AS value, CAST(coalesce(sum(qty), 0) AS DECIMAL(28,2)) AS qty,
       count(DISTINCT CASE WHEN value IS NOT NULL THEN coalesce('c' || Product_Code, '') END) AS skus,
       count(DISTINCT CASE WHEN value IS NOT NULL THEN coalesce('c' || Store_Code, '') END) AS stores,
       CAST(sum(prior_value) AS DECIMAL(28,2)) AS prior_value,
       CAST(coalesce(sum(value), 0) - coalesce(sum(prior_value), 0) AS DECIMAL(28,2)) AS delta,
       CAST(coalesce(sum(value) FILTER (flag = 'Dead'), 0) AS DECIMAL(28,2)) AS dead_value
FROM rows GROUP BY Date, CUBE (Account_Name, State, Clean_Therapy_Area)""",
)


def _file_cost(table: str, layout: str, cell: str) -> str:
    return (
        f"SELECT file_id, round_even({_n(cell)}, 2) AS cost FROM (SELECT DISTINCT file_id, row_no, {cell} FROM {table}) "
        f"WHERE file_id IN (SELECT file_id FROM stock_files WHERE layout = '{layout}')"
    )


# The files that count are found anew for every time at which one arrived.
VALUE_RESTATEMENTS_SQL = f"""WITH costs AS (
  SELECT file_id, sum(cost) AS cost FROM (
    {_file_cost('stock_rows_a', 'A', 'n_pur_amt')}
    UNION ALL {_file_cost('stock_rows_b', 'B', 'Cost_Value_E_Tax')}
    UNION ALL {_file_cost('stock_rows_c', 'C', 'StkValue')}) GROUP BY 1
),
files AS (SELECT DISTINCT file_id, account_name, file_name, received_at, {_month('report_month')} AS month FROM stock_files),
times AS (SELECT DISTINCT account_name, received_at AS moment FROM files),
counting AS (
  SELECT t.account_name, t.moment, f.month, f.file_id FROM times t
  JOIN files f ON f.account_name = t.account_name AND f.received_at <= t.moment
  QUALIFY row_number() OVER (PARTITION BY t.account_name, t.moment, f.file_name ORDER BY f.received_at DESC, f.file_id DESC) = 1
),
states AS (
  SELECT m.account_name, m.month, t.moment, list(c.file_id ORDER BY c.file_id) FILTER (c.file_id IS NOT NULL) AS ids,
         count(c.file_id) AS files, coalesce(sum(k.cost), 0) AS cost
  FROM (SELECT DISTINCT account_name, month FROM files WHERE month IS NOT NULL) m
  JOIN times t ON t.account_name = m.account_name
  LEFT JOIN counting c ON c.account_name = m.account_name AND c.month = m.month AND c.moment = t.moment
  LEFT JOIN costs k ON k.file_id = c.file_id
  GROUP BY ALL
),
changed AS (
  SELECT * FROM states
  QUALIFY ids IS DISTINCT FROM lag(ids) OVER (PARTITION BY account_name, month ORDER BY moment)
)
SELECT account_name AS Account_Name, month AS Date, moment AS received_at, files, CAST(cost AS DECIMAL(28,2)) AS cost,
       CAST(cost - coalesce(lag(cost) OVER (PARTITION BY account_name, month ORDER BY moment), 0) AS DECIMAL(28,2)) AS change
FROM changed"""


SLICED_REPORT_TABLES_SQL = _with(
    MODEL_CTES,
    """,
months AS (SELECT Date FROM dim_date WHERE Date IN (DATE '2026-05-01', DATE '2026-06-01')),
members AS (
  SELECT Date, Stock_Cost_Value AS v, unnest(['Account_Name', 'State', 'Clean_Therapy_Area', 'Product_Name']) AS report,
         unnest([Store_Account, State, Clean_Therapy_Area, Product_Name]) AS member
  FROM ef WHERE Store_Account IN ('Carelane Chemists', 'Medora Care')
),
sums AS (SELECT Date, report, member, sum(v) AS v FROM members GROUP BY ALL),
found AS (
  SELECT m.Date, report, member, sum(v) FILTER (s.Date = m.Date) AS value, sum(v) FILTER (s.Date < m.Date) AS prior_value
  FROM months m JOIN sums s ON s.Date IN (m.Date, CAST(m.Date - INTERVAL 1 MONTH AS DATE)) GROUP BY ALL
)
SELECT Date, report, member, CAST(value AS DECIMAL(28,2)) AS value, CAST(prior_value AS DECIMAL(28,2)) AS prior_value,
       CAST(coalesce(value, 0) - coalesce(prior_value, 0) AS DECIMAL(28,2)) AS delta,
       CASE WHEN sum(value) OVER all_members > 0
            THEN CAST(value AS DOUBLE) / CAST(sum(value) OVER all_members AS DOUBLE) END AS share,
       CASE WHEN value IS NOT NULL
            THEN CAST(rank() OVER (PARTITION BY Date, report ORDER BY value DESC NULLS LAST) AS INTEGER) END AS rank
FROM found WINDOW all_members AS (PARTITION BY Date, report)""",
)


STOCK_VALUE_BRIDGE_SQL = _with(
    MODEL_CTES,
    """, moved AS (
  SELECT m.*, s.Account_Name,
         CASE WHEN m.value IS NULL OR m.prior_value IS NULL THEN 0
              WHEN m.prior_qty <> 0
              THEN (CAST(m.qty AS DOUBLE) - CAST(m.prior_qty AS DOUBLE)) * CAST(m.prior_value AS DOUBLE) / CAST(m.prior_qty AS DOUBLE)
              WHEN m.qty > 0 THEN CAST(m.delta AS DOUBLE) ELSE 0 END AS by_quantity
  FROM movement m LEFT JOIN dim_store s ON s.Store_Code IS NOT DISTINCT FROM m.Store_Code)
SELECT Date, Account_Name,
       CAST(coalesce(sum(prior_value), 0) AS DECIMAL(28,2)) AS prior_value,
       CAST(coalesce(sum(value) FILTER (prior_value IS NULL), 0) AS DECIMAL(28,2)) AS new_value,
       CAST(coalesce(-sum(prior_value) FILTER (value IS NULL), 0) AS DECIMAL(28,2)) AS vanished_value,
       CAST(sum(by_quantity) AS DOUBLE) AS quantity_effect,
       CAST(coalesce(sum(CAST(delta AS DOUBLE) - by_quantity) FILTER (value IS NOT NULL AND prior_value IS NOT NULL), 0) AS DOUBLE) AS cost_effect,
       CAST(coalesce(sum(value), 0) AS DECIMAL(28,2)) AS value
FROM moved GROUP BY Date, Account_Name""",
)

BY_QUERY = {
    "conform_stock_feeds": CONFORM_STOCK_FEEDS_SQL,
    "conform_layout_a": CONFORM_LAYOUT_A_SQL,
    "conform_layout_b": CONFORM_LAYOUT_B_SQL,
    "conform_layout_c": CONFORM_LAYOUT_C_SQL,
    "store_geo_enrichment": STORE_GEO_ENRICHMENT_SQL,
    "load_row_counts": LOAD_ROW_COUNTS_SQL,
    "main_clean": MAIN_CLEAN_SQL,
    "quarantine_negative": QUARANTINE_NEGATIVE_SQL,
    "fact_staging": FACT_STAGING_SQL,
    "monthly_refresh": FACT_SQL,
    "dim_store": DIM_STORE_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "dim_date": DIM_DATE_SQL,
    "category_counts": CATEGORY_COUNTS_SQL,
    "unmapped_categories": UNMAPPED_CATEGORIES_SQL,
    "reconcile_model": RECONCILE_MODEL_SQL,
    "monthly_totals": MONTHLY_TOTALS_SQL,
    "account_month_totals": ACCOUNT_MONTH_TOTALS_SQL,
    "executive_kpis": EXECUTIVE_KPIS_SQL,
    "store_coverage": STORE_COVERAGE_SQL,
    "mom_movement": MOM_MOVEMENT_SQL,
    "movement_by_month": MOVEMENT_BY_MONTH_SQL,
    "movement_by_therapy": MOVEMENT_BY_THERAPY_SQL,
    "dead_stock_list": DEAD_STOCK_LIST_SQL,
    "l3m_comparison": L3M_COMPARISON_SQL,
    "abc_classification": ABC_CLASSIFICATION_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "gainers_decliners": GAINERS_DECLINERS_SQL,
    "value_by_state": VALUE_BY_STATE_SQL,
    "value_by_city": VALUE_BY_CITY_SQL,
    "store_value_by_account": STORE_VALUE_BY_ACCOUNT_SQL,
    "value_share_by_account_therapy": VALUE_SHARE_BY_ACCOUNT_THERAPY_SQL,
    "manufacturer_value_share": MANUFACTURER_VALUE_SHARE_SQL,
    "account_therapy_matrix": ACCOUNT_THERAPY_MATRIX_SQL,
    "geo_rollup": GEO_ROLLUP_SQL,
    "product_rollup": PRODUCT_ROLLUP_SQL,
    "zero_stock_summary": ZERO_STOCK_SUMMARY_SQL,
    "data_quality_summary": DATA_QUALITY_SUMMARY_SQL,
    "quarantine_profile": QUARANTINE_PROFILE_SQL,
    "store_code_conflicts": STORE_CODE_CONFLICTS_SQL,
    "sku_rekey_fact": SKU_REKEY_FACT_SQL,
    "new_vanished_counts": NEW_VANISHED_COUNTS_SQL,
    "keyword_city_state": KEYWORD_CITY_STATE_SQL,
    "late_file_report": LATE_FILE_REPORT_SQL,
    "superseded_file_report": SUPERSEDED_FILE_REPORT_SQL,
    "validate_stock_files": VALIDATE_STOCK_FILES_SQL,
    "lookup_key_check": LOOKUP_KEY_CHECK_SQL,
    "spot_check": SPOT_CHECK_SQL,
    "missing_store_snapshots": MISSING_STORE_SNAPSHOTS_SQL,
    "dead_stock_streaks": DEAD_STOCK_STREAKS_SQL,
    "abc_class_migration": ABC_CLASS_MIGRATION_SQL,
    "chain_scorecard": CHAIN_SCORECARD_SQL,
    "sku_not_found_report": SKU_NOT_FOUND_REPORT_SQL,
    "product_name_conflicts": PRODUCT_NAME_CONFLICTS_SQL,
    "store_drillthrough": STORE_DRILLTHROUGH_SQL,
    "numeric_coercion_report": NUMERIC_COERCION_REPORT_SQL,
    "mrp_margin_by_account": MRP_MARGIN_BY_ACCOUNT_SQL,
    "dead_stock_aging": DEAD_STOCK_AGING_SQL,
    "resolve_file_columns": RESOLVE_FILE_COLUMNS_SQL,
}
