"""Reference SQL for the jobs, in DuckDB's dialect.

Each constant states in plain SQL what one job returns, over views named
``extract_lines``, ``extract_files`` and ``portfolio``. The tests run them on
DuckDB and compare with the Spark jobs. They are specifications, not the
implementation: the Spark jobs are written for distributed execution and
share none of this text.

The shared fragments below build common table expressions; every constant is
a complete statement.
"""

from __future__ import annotations

# Amount text: field 13 (DuckDB lists are 1-based), quotes removed, outer
# white space trimmed.
_AMOUNT_TEXT = r"""regexp_replace(replace(p[14], '"', ''), '^\s+|\s+$', '', 'g')"""
_DECIMAL_TEXT = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_EXACT = f"CASE WHEN regexp_full_match(t, {_DECIMAL_TEXT}) THEN TRY_CAST(t AS DECIMAL(18,2)) END"
# Java's float parser accepts a trailing type letter; the double's shortest
# digits go through text into the 18-place decimal.
_F32 = "TRY_CAST(regexp_replace(t, '[fFdD]$', '') AS FLOAT)"
_FLOAT32 = (
    f"CASE WHEN {_F32} IS NOT NULL AND NOT isnan({_F32}) AND NOT isinf({_F32}) "
    f"THEN TRY_CAST(CAST(CAST({_F32} AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)) END"
)

_BODY = f"""
heads AS (SELECT extract_file, line AS first_line FROM extract_lines WHERE line_no = 1),
body AS (
  SELECT l.extract_file, l.line_no, l.line, string_split(l.line, chr(9)) AS p
  FROM extract_lines l LEFT JOIN heads h USING (extract_file)
  WHERE h.first_line IS NULL OR l.line <> h.first_line
),
parsed AS (
  SELECT extract_file, line_no, line, len(p) AS field_count,
         regexp_replace(replace(p[3], '"', ''), '^0+', '') AS store_number,
         regexp_replace(replace(p[2], '"', ''), '^0+', '') AS customer_number,
         {_EXACT} AS exact_amount,
         {_FLOAT32} AS float32_amount
  FROM (SELECT *, {_AMOUNT_TEXT} AS t FROM body)
)"""


def _sales(mode: str) -> str:
    col = "exact_amount" if mode == "exact" else "float32_amount"
    return f"""
failed AS (
  SELECT DISTINCT extract_file FROM parsed WHERE field_count < 14 OR {col} IS NULL
),
sales AS (
  SELECT extract_file, line_no, store_number, customer_number, {col} AS amount
  FROM parsed WHERE extract_file NOT IN (SELECT extract_file FROM failed)
)"""


def _totals(mode: str) -> str:
    cast = "DECIMAL(28,2)" if mode == "exact" else "DECIMAL(38,18)"
    return f"""
totals AS (
  SELECT s.extract_file, s.store_number, p.metro_branch AS branch,
         CAST(SUM(s.amount) AS {cast}) AS total_amount
  FROM sales s JOIN portfolio p
    ON s.store_number = p.store_number AND s.customer_number = p.customer_number
  GROUP BY s.extract_file, s.store_number, p.metro_branch
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


def _exact_chain() -> str:
    return _with(_BODY, _sales("exact"), _totals("exact"))


_RANKED = """
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY extract_file
             ORDER BY total_amount, store_number NULLS FIRST, branch NULLS FIRST) - 1 AS idx,
         COUNT(*) OVER (PARTITION BY extract_file) AS n
  FROM totals
)"""

FIRST_LINE_SQL = "SELECT extract_file, line AS first_line FROM extract_lines WHERE line_no = 1"

DROP_HEADER_LINES_SQL = _with(_BODY) + " SELECT extract_file, line_no, line FROM body"

POSITIONAL_FIELDS_SQL = (
    _with(_BODY)
    + """ SELECT extract_file, line_no, CAST(len(p) AS INTEGER) AS field_count,
  p[2] AS customer_field, p[3] AS store_field, p[14] AS amount_field FROM body"""
)

STRIP_QUOTES_SQL = (
    _with(_BODY)
    + """ SELECT extract_file, line_no, replace(p[2], '"', '') AS customer_field,
  replace(p[3], '"', '') AS store_field, replace(p[14], '"', '') AS amount_field FROM body"""
)

NORMALIZE_KEYS_SQL = (
    _with(_BODY)
    + """ SELECT extract_file, line_no,
  regexp_replace(replace(p[3], '"', ''), '^0+', '') AS store_number,
  regexp_replace(replace(p[2], '"', ''), '^0+', '') AS customer_number FROM body"""
)

PARSE_AMOUNTS_SQL = (
    _with(_BODY)
    + """ SELECT extract_file, line_no, replace(p[14], '"', '') AS amount_text, exact_amount AS amount
  FROM parsed JOIN body USING (extract_file, line_no) WHERE len(p) >= 14"""
)

PARSE_AMOUNTS_FLOAT32_SQL = (
    _with(_BODY)
    + """ SELECT extract_file, line_no, replace(p[14], '"', '') AS amount_text, float32_amount AS amount
  FROM parsed JOIN body USING (extract_file, line_no) WHERE len(p) >= 14"""
)

SALES_EXTRACT_IMPORT_SQL = _with(_BODY, _sales("exact")) + " SELECT * FROM sales"

SALES_EXTRACT_IMPORT_FLOAT32_SQL = _with(_BODY, _sales("float32")) + " SELECT * FROM sales"

EXTRACT_FILE_VALIDATION_SQL = (
    _with(_BODY)
    + """,
lc AS (
  SELECT l.extract_file, COUNT(*) AS line_count,
         COUNT(*) FILTER (WHERE l.line = h.first_line) AS header_lines
  FROM extract_lines l LEFT JOIN heads h USING (extract_file) GROUP BY l.extract_file
),
bad AS (
  SELECT extract_file, COUNT(*) AS malformed_lines, MIN(line_no) AS first_malformed_line_no
  FROM parsed WHERE field_count < 14 OR exact_amount IS NULL GROUP BY extract_file
)
SELECT f.extract_file,
       CAST(COALESCE(lc.line_count, 0) AS BIGINT) AS line_count,
       CAST(COALESCE(lc.header_lines, 0) AS BIGINT) AS header_lines,
       CAST(COALESCE(bad.malformed_lines, 0) AS BIGINT) AS malformed_lines,
       CAST(bad.first_malformed_line_no AS BIGINT) AS first_malformed_line_no,
       CASE WHEN COALESCE(lc.line_count, 0) = 0 THEN 'empty'
            WHEN COALESCE(bad.malformed_lines, 0) > 0 THEN 'failed' ELSE 'passed' END AS status
FROM extract_files f LEFT JOIN lc USING (extract_file) LEFT JOIN bad USING (extract_file)"""
)

MALFORMED_EXTRACT_LINES_SQL = (
    _with(_BODY)
    + """ SELECT extract_file, line_no, line,
  CASE WHEN field_count < 14 THEN 'short' ELSE 'bad_amount' END AS reason
  FROM parsed WHERE field_count < 14 OR exact_amount IS NULL"""
)

BRANCH_MAPPING_SQL = "SELECT store_number, customer_number, metro_branch AS branch FROM portfolio"

JOIN_SALES_TO_BRANCHES_SQL = (
    _with(_BODY, _sales("exact"))
    + """ SELECT s.extract_file, s.line_no, s.store_number, s.customer_number, p.metro_branch AS branch, s.amount
  FROM sales s JOIN portfolio p ON s.store_number = p.store_number AND s.customer_number = p.customer_number"""
)

SALES_BY_STORE_BRANCH_SQL = (
    _with(_BODY, _sales("exact"))
    + """ SELECT s.extract_file, s.store_number, p.metro_branch AS branch, s.amount
  FROM sales s JOIN portfolio p ON s.store_number = p.store_number AND s.customer_number = p.customer_number"""
)

STORE_BRANCH_TOTALS_SQL = _exact_chain() + " SELECT extract_file, store_number, branch, total_amount FROM totals"

STORE_BRANCH_TOTALS_FLOAT32_SQL = (
    _with(_BODY, _sales("float32"), _totals("float32"))
    + " SELECT extract_file, store_number, branch, total_amount FROM totals"
)

GROUP_COUNT_SQL = (
    _exact_chain()
    + """,
passing AS (SELECT DISTINCT extract_file FROM extract_lines WHERE extract_file NOT IN (SELECT extract_file FROM failed))
SELECT p.extract_file, CAST(COUNT(t.extract_file) AS BIGINT) AS group_count
FROM passing p LEFT JOIN totals t USING (extract_file) GROUP BY p.extract_file"""
)

SORT_BY_TOTAL_SQL = (
    _exact_chain()
    + """ SELECT extract_file, total_amount, store_number, branch FROM totals
  ORDER BY extract_file, total_amount, store_number NULLS FIRST, branch NULLS FIRST"""
)

RANKED_STORE_BRANCH_TOTALS_SQL = (
    _with(_BODY, _sales("exact"), _totals("exact"), _RANKED)
    + """ SELECT extract_file, store_number, branch, total_amount, CAST(idx AS BIGINT) AS idx,
  CAST(n AS BIGINT) AS n, idx = n // 2 AS is_median FROM ranked"""
)

MEDIAN_STORE_BRANCH_SALES_SQL = (
    _with(_BODY, _sales("exact"), _totals("exact"), _RANKED)
    + " SELECT extract_file, total_amount, store_number, branch FROM ranked WHERE idx = n // 2"
)

MEDIAN_STORE_BRANCH_SALES_FLOAT32_SQL = (
    _with(_BODY, _sales("float32"), _totals("float32"), _RANKED)
    + " SELECT extract_file, total_amount, store_number, branch FROM ranked WHERE idx = n // 2"
)

MEDIAN_REPORT_LINES_SQL = (
    _with(_BODY, _sales("exact"), _totals("exact"), _RANKED)
    + """ SELECT extract_file, CAST(total_amount AS VARCHAR) || ' ' || repeat('-', 30) || ' '
  || store_number || repeat('+', 16) || COALESCE(branch, 'null') AS report_line
  FROM ranked WHERE idx = n // 2"""
)

UPPER_MEDIAN_PER_STORE_SQL = (
    _exact_chain()
    + """,
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY extract_file, store_number
             ORDER BY total_amount, branch NULLS FIRST) - 1 AS idx,
         COUNT(*) OVER (PARTITION BY extract_file, store_number) AS k
  FROM totals
)
SELECT extract_file, store_number, branch, total_amount, CAST(k AS BIGINT) AS branch_count
FROM r WHERE idx = k // 2"""
)

_SALE_RANK = """
g AS (
  SELECT extract_file, line_no, amount,
         ROW_NUMBER() OVER (ORDER BY amount, extract_file, line_no) - 1 AS idx,
         COUNT(*) OVER () AS n
  FROM sales
)"""

GLOBAL_ROW_INDEX_SQL = (
    _with(_BODY, _sales("exact"), _SALE_RANK) + " SELECT extract_file, line_no, amount, CAST(idx AS BIGINT) AS idx FROM g"
)

# The default position of the row lookup is the lower quartile, n // 4.
ROW_AT_INDEX_SQL = (
    _with(_BODY, _sales("exact"), _SALE_RANK)
    + " SELECT extract_file, line_no, amount, CAST(idx AS BIGINT) AS idx FROM g WHERE idx = n // 4"
)

UPPER_MEDIAN_ROW_SQL = (
    _with(_BODY, _sales("exact"), _SALE_RANK) + " SELECT extract_file, line_no, amount FROM g WHERE idx = n // 2"
)

FLOAT32_AMOUNT_MISMATCHES_SQL = (
    _with(_BODY)
    + """ SELECT extract_file, line_no, exact_amount, float32_amount,
  CAST(float32_amount - exact_amount AS DECIMAL(38,18)) AS diff
  FROM parsed WHERE field_count >= 14 AND exact_amount IS NOT NULL AND float32_amount IS NOT NULL
    AND exact_amount <> float32_amount"""
)

FLOAT32_AMOUNT_DRIFT_SQL = (
    _with(_BODY, _sales("exact"), _totals("exact"))
    + """,
f_failed AS (SELECT DISTINCT extract_file FROM parsed WHERE field_count < 14 OR float32_amount IS NULL),
f_sales AS (
  SELECT extract_file, store_number, customer_number, float32_amount AS amount
  FROM parsed WHERE extract_file NOT IN (SELECT extract_file FROM f_failed)
),
f_totals AS (
  SELECT s.extract_file, s.store_number, p.metro_branch AS branch, CAST(SUM(s.amount) AS DECIMAL(38,18)) AS total_amount
  FROM f_sales s JOIN portfolio p ON s.store_number = p.store_number AND s.customer_number = p.customer_number
  GROUP BY 1, 2, 3
)
SELECT e.extract_file, e.store_number, e.branch, e.total_amount AS exact_total,
       f.total_amount AS float32_total, CAST(f.total_amount - e.total_amount AS DECIMAL(38,18)) AS drift
FROM totals e JOIN f_totals f ON e.extract_file = f.extract_file AND e.store_number = f.store_number
  AND e.branch IS NOT DISTINCT FROM f.branch"""
)

DUPLICATE_EXTRACT_LINES_SQL = (
    _with(_BODY)
    + """ SELECT extract_file, line, CAST(COUNT(*) AS BIGINT) AS copies, MIN(line_no) AS first_line_no
  FROM body GROUP BY extract_file, line HAVING COUNT(*) >= 2"""
)

KEY_NORMALIZATION_COLLISIONS_SQL = (
    _with(_BODY)
    + """,
k AS (
  SELECT 'store' AS key_kind, p[3] AS raw FROM body WHERE len(p) >= 3
  UNION ALL
  SELECT 'customer', p[2] FROM body WHERE len(p) >= 3
)
SELECT key_kind, regexp_replace(replace(raw, '"', ''), '^0+', '') AS clean_key,
       CAST(COUNT(DISTINCT raw) AS BIGINT) AS spellings, CAST(COUNT(*) AS BIGINT) AS line_count
FROM k GROUP BY 1, 2 HAVING COUNT(DISTINCT raw) >= 2"""
)

QUOTED_TAB_LINES_SQL = (
    _with(_BODY)
    + """ SELECT extract_file, line_no, CAST(len(p) AS INTEGER) AS field_count,
  CAST(list_position(list_transform(p, lambda x: (length(x) - length(replace(x, '"', ''))) % 2 = 1), true) - 1 AS INTEGER)
    AS first_odd_field
  FROM body
  WHERE list_position(list_transform(p, lambda x: (length(x) - length(replace(x, '"', ''))) % 2 = 1), true) IS NOT NULL"""
)

UNMATCHED_SALES_KEYS_SQL = (
    _with(_BODY, _sales("exact"))
    + """ SELECT extract_file, store_number, customer_number, CAST(COUNT(*) AS BIGINT) AS sale_lines,
  CAST(SUM(amount) AS DECIMAL(28,2)) AS amount_total
  FROM sales s
  WHERE NOT EXISTS (SELECT 1 FROM portfolio p WHERE p.store_number = s.store_number
                    AND p.customer_number = s.customer_number)
  GROUP BY 1, 2, 3"""
)

IDLE_PORTFOLIO_CUSTOMERS_SQL = (
    _with(_BODY, _sales("exact"))
    + """ SELECT store_number, customer_number, metro_branch AS branch, CAST(COUNT(*) AS BIGINT) AS portfolio_rows
  FROM portfolio p
  WHERE NOT EXISTS (SELECT 1 FROM sales s WHERE s.store_number = p.store_number
                    AND s.customer_number = p.customer_number)
  GROUP BY 1, 2, 3"""
)

PORTFOLIO_DUPLICATE_KEYS_SQL = """
SELECT store_number, customer_number, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(DISTINCT metro_branch) AS BIGINT) AS branch_count,
       bool_or(metro_branch IS NULL) AS has_null_branch
FROM portfolio WHERE store_number IS NOT NULL AND customer_number IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(*) >= 2"""

# DuckDB's upper() maps a sharp s to its capital form rather than to "SS";
# the labels in use carry no sharp s.
BRANCH_LABEL_VARIANTS_SQL = r"""
SELECT store_number, upper(regexp_replace(metro_branch, '^\s+|\s+$', '', 'g')) AS folded_branch,
       CAST(COUNT(DISTINCT metro_branch) AS BIGINT) AS variants, CAST(COUNT(*) AS BIGINT) AS portfolio_rows
FROM portfolio WHERE store_number IS NOT NULL AND metro_branch IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(DISTINCT metro_branch) >= 2"""

PORTFOLIO_SQL = "SELECT store_number, customer_number, metro_branch FROM portfolio"
TEXT_LINES_SQL = "SELECT extract_file, line_no, line FROM extract_lines"

LATE_BOOKING_LINES_SQL = (
    _with(_BODY, _sales("exact"))
    + """ SELECT s.extract_file, s.line_no, b.booking_date, f.period_start,
  CAST(f.period_start - b.booking_date AS INTEGER) AS days_before, s.amount
  FROM sales s
  JOIN (SELECT extract_file, line_no, CAST(try_strptime(p[4], '%Y%m%d') AS DATE) AS booking_date FROM body) b
    USING (extract_file, line_no)
  JOIN extract_files f ON f.extract_file = s.extract_file
  WHERE b.booking_date < f.period_start"""
)

LATEST_PERIOD_MEDIANS_SQL = (
    _with(_BODY, _sales("exact"), _totals("exact"), _RANKED)
    + """,
m AS (SELECT extract_file, total_amount, store_number, branch FROM ranked WHERE idx = n // 2),
d AS (
  SELECT f.period_start, f.period_end, m.*,
         ROW_NUMBER() OVER (PARTITION BY f.period_start
                            ORDER BY f.period_end DESC NULLS LAST, f.created_at DESC NULLS LAST, m.extract_file DESC) AS r
  FROM m JOIN extract_files f USING (extract_file)
)
SELECT period_start, period_end, extract_file, total_amount, store_number, branch FROM d WHERE r = 1"""
)

_PASSED = """
passed AS (
  SELECT DISTINCT extract_file FROM extract_lines WHERE extract_file NOT IN (SELECT extract_file FROM failed)
)"""

CURRENT_SALES_LEDGER_SQL = (
    _with(_BODY, _sales("exact"), _PASSED)
    + """,
snapshots AS (
  SELECT f.period_start, f.extract_file,
         ROW_NUMBER() OVER (PARTITION BY f.period_start
                            ORDER BY f.period_end DESC NULLS LAST, f.created_at DESC NULLS LAST, f.extract_file DESC) AS r
  FROM extract_files f JOIN passed USING (extract_file) WHERE f.period_start IS NOT NULL
)
SELECT c.period_start, s.* FROM sales s JOIN snapshots c USING (extract_file) WHERE c.r = 1"""
)

EXACT_AMOUNT_QUANTILES_SQL = (
    _with(_BODY, _sales("exact"))
    + """,
ordered AS (SELECT amount, ROW_NUMBER() OVER (ORDER BY amount) - 1 AS position, COUNT(*) OVER () AS sales FROM sales)
SELECT q.quantile, o.position, o.amount, o.sales
FROM (VALUES (0.01::DOUBLE), (0.1), (0.25), (0.5), (0.75), (0.9), (0.99)) q(quantile)
JOIN ordered o ON o.position = CAST(floor(q.quantile::DECIMAL(9,4) * o.sales) AS BIGINT)"""
)

SUGGESTED_KEY_REPAIRS_SQL = (
    _with(_BODY, _sales("exact"))
    + """,
known AS (
  SELECT DISTINCT store_number, customer_number FROM portfolio
  WHERE store_number IS NOT NULL AND customer_number IS NOT NULL
),
lost AS (
  SELECT store_number, customer_number, COUNT(*) AS sale_lines FROM sales
  ANTI JOIN known USING (store_number, customer_number) GROUP BY ALL
),
pairs AS (
  SELECT l.*, k.store_number AS suggested_store_number, k.customer_number AS suggested_customer_number
  FROM lost l JOIN known k ON l.store_number = k.store_number
  WHERE levenshtein(l.customer_number, k.customer_number) = 1
  UNION ALL
  SELECT l.*, k.store_number, k.customer_number
  FROM lost l JOIN known k ON l.customer_number = k.customer_number
  WHERE levenshtein(l.store_number, k.store_number) = 1
)
SELECT store_number, customer_number, suggested_store_number, suggested_customer_number, sale_lines,
       COUNT(*) OVER (PARTITION BY store_number, customer_number) AS suggestions
FROM pairs"""
)

_DATE_TEXT = "trim(replace(p[4], '\"', ''))"
_DATED = f"""
dated AS (
  SELECT s.*, CASE WHEN regexp_full_match({_DATE_TEXT}, '[0-9]{{8}}') AND NOT starts_with({_DATE_TEXT}, '0000')
                   THEN CAST(try_strptime({_DATE_TEXT}, '%Y%m%d') AS DATE) END AS day
  FROM sales s JOIN body USING (extract_file, line_no)
)"""

BOOKING_PERIOD_COVERAGE_SQL = (
    _with(_BODY, _sales("exact"), _PASSED, _DATED)
    + """ SELECT s.extract_file, c.extract_file AS covering_file, COUNT(*) AS sale_lines,
  CAST(SUM(s.amount) AS DECIMAL(28,2)) AS total_amount
  FROM dated s
  LEFT JOIN (SELECT * FROM extract_files SEMI JOIN passed USING (extract_file)) c
    ON s.day BETWEEN c.period_start AND c.period_end
  GROUP BY 1, 2"""
)

CUSTOMER_ACTIVITY_SPELLS_SQL = (
    _with(_BODY, _sales("exact"), _DATED)
    + """,
days AS (SELECT DISTINCT store_number, customer_number, day FROM dated WHERE day IS NOT NULL),
starts AS (
  SELECT *, COALESCE(day - LAG(day) OVER (PARTITION BY store_number, customer_number ORDER BY day) > 30, TRUE) AS starts
  FROM days
),
spells AS (
  SELECT *, COUNT(*) FILTER (WHERE starts) OVER (PARTITION BY store_number, customer_number ORDER BY day) AS spell FROM starts
)
SELECT store_number, customer_number, MIN(day) AS first_day, MAX(day) AS last_day, COUNT(*) AS active_days
FROM spells GROUP BY store_number, customer_number, spell"""
)

SNAPSHOT_LINE_CHANGES_SQL = (
    _with(_BODY, _sales("exact"), _PASSED)
    + """,
snapshots AS (
  SELECT period_start, extract_file,
         LAG(extract_file) OVER (PARTITION BY period_start
                                 ORDER BY period_end NULLS FIRST, created_at NULLS FIRST, extract_file) AS previous_file
  FROM extract_files SEMI JOIN passed USING (extract_file) WHERE period_start IS NOT NULL
),
counted AS (
  SELECT s.*, b.line, 0 AS previous_copies, 1 AS copies FROM snapshots s JOIN body b ON b.extract_file = s.extract_file
  UNION ALL
  SELECT s.*, b.line, 1, 0 FROM snapshots s JOIN body b ON b.extract_file = s.previous_file
)
SELECT period_start, extract_file, previous_file, line,
       CAST(SUM(previous_copies) AS BIGINT) AS previous_copies, CAST(SUM(copies) AS BIGINT) AS copies
FROM counted GROUP BY ALL HAVING SUM(previous_copies) <> SUM(copies)"""
)
