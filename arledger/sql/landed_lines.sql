-- Common table expressions: landed lines stripped of white space (Python's
-- str.strip set), split on ';', checked under the load and report rules, and
-- files rejected whole when one of their lines is malformed.
c_split AS (
  SELECT line_id, file_name, line_no, line, loaded_at,
         string_split(regexp_replace(line,
           '^[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g'), ';') AS f
  FROM customer_lines),
c_checked AS (
  SELECT *, len(f) AS n,
    CASE WHEN len(f) < 5 THEN 'short'
         WHEN NOT coalesce(regexp_full_match(f[1], '[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL, false)
           OR NOT (f[2] = '' OR coalesce(regexp_full_match(f[2], '[0-9]+') AND try_cast(f[2] AS BIGINT) IS NOT NULL, false))
           OR NOT (f[3] = '' OR coalesce(regexp_full_match(f[3], '[0-9]+') AND try_cast(f[3] AS BIGINT) IS NOT NULL, false))
           THEN 'bad_number'
         WHEN length(f[4]) > 24 OR length(f[5]) > 128 THEN 'too_long' END AS load_reason,
    CASE WHEN len(f) < 5 THEN 'short' END AS report_reason
  FROM c_split),
p_split AS (
  SELECT line_id, file_name, line_no, line, loaded_at,
         string_split(regexp_replace(line,
           '^[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g'), ';') AS f
  FROM payment_lines),
p_padded AS (
  SELECT *, len(f) AS n,
    CASE WHEN length(f[2]) = 7 THEN '0' || f[2] ELSE f[2] END AS padded
  FROM p_split),
p_typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(padded, '[0-9]{8}') AND substr(padded, 5, 4) <> '0000'
         THEN CAST(try_strptime(padded, '%d%m%Y') AS DATE) END AS pdate,
    CASE WHEN regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN try_cast(f[4] AS DECIMAL(18,2)) END AS amt,
    coalesce(f[5] = 't', false) AS is_paid,
    coalesce(regexp_full_match(f[1], '[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL, false) AS id_ok,
    coalesce(regexp_full_match(f[3], '[0-9]+') AND try_cast(f[3] AS BIGINT) IS NOT NULL, false) AS extra_ok
  FROM p_padded),
p_checked AS (
  SELECT *,
    CASE WHEN n < 5 THEN 'short' WHEN NOT id_ok THEN 'bad_customer_id'
         WHEN pdate IS NULL THEN 'bad_date' WHEN NOT extra_ok THEN 'bad_extra'
         WHEN amt IS NULL THEN 'bad_amount' END AS load_reason,
    CASE WHEN n < 5 THEN 'short' WHEN pdate IS NULL THEN 'bad_date'
         WHEN amt IS NULL THEN 'bad_amount' END AS report_reason
  FROM p_typed),
c_report AS (
  SELECT * FROM c_checked
  WHERE file_name NOT IN (SELECT file_name FROM c_checked WHERE report_reason IS NOT NULL)),
p_report AS (
  SELECT * FROM p_checked
  WHERE file_name NOT IN (SELECT file_name FROM p_checked WHERE report_reason IS NOT NULL)),
c_load AS (
  SELECT * FROM c_checked
  WHERE file_name NOT IN (SELECT file_name FROM c_checked WHERE load_reason IS NOT NULL)),
p_load AS (
  SELECT * FROM p_checked
  WHERE file_name NOT IN (SELECT file_name FROM p_checked WHERE load_reason IS NOT NULL)),
facts AS (
  SELECT line_id, f[1] AS customer_id, pdate AS payment_date, amt AS amount, is_paid AS paid
  FROM p_report),
c_ranked AS (
  SELECT f[1] AS id, f[5] AS name, line_id, file_name, line_no,
    row_number() OVER (PARTITION BY f[1] ORDER BY file_name DESC, line_no DESC, line_id DESC) AS from_last,
    row_number() OVER (PARTITION BY f[1] ORDER BY file_name, line_no, line_id) AS from_first,
    count(*) OVER (PARTITION BY f[1]) AS lines
  FROM c_report),
dedup AS (
  SELECT l.id, l.name, fst.line_id AS first_line_id, l.lines,
         fst.file_name AS first_file, fst.line_no AS first_line_no
  FROM c_ranked l JOIN c_ranked fst ON l.id = fst.id AND fst.from_first = 1
  WHERE l.from_last = 1),
per_id AS (
  SELECT customer_id,
    coalesce(sum(CASE WHEN NOT paid THEN amount END), 0) AS owed,
    coalesce(sum(CASE WHEN paid THEN amount END), 0) AS received
  FROM facts GROUP BY customer_id),
balances AS (
  SELECT d.id, d.name, coalesce(p.owed, 0) AS owed, coalesce(p.received, 0) AS received,
         d.first_file, d.first_line_no, d.first_line_id
  FROM dedup d LEFT JOIN per_id p ON p.customer_id = d.id),
ledger AS (
  SELECT payment_date, strftime(payment_date, '%d/%m/%Y') AS date_label,
    coalesce(sum(CASE WHEN NOT paid THEN amount END), 0) AS owed,
    coalesce(sum(CASE WHEN paid THEN amount END), 0) AS received
  FROM facts GROUP BY payment_date),
stored_customers AS (
  SELECT line_id, CAST(f[1] AS BIGINT) AS id,
    CASE WHEN f[2] = '' THEN -1 ELSE CAST(f[2] AS BIGINT) END AS extra1,
    CASE WHEN f[3] = '' THEN -1 ELSE CAST(f[3] AS BIGINT) END AS extra2,
    CASE WHEN f[4] = '' THEN '-1'
         WHEN regexp_full_match(f[4], '[0-9]+') THEN coalesce(nullif(ltrim(f[4], '0'), ''), '0')
         ELSE f[4] END AS phone,
    f[5] AS name
  FROM c_load),
stored_payments AS (
  SELECT line_id, CAST(f[1] AS BIGINT) AS customer_id, pdate AS payment_date,
         CAST(f[3] AS BIGINT) AS extra, amt AS amount, is_paid AS paid
  FROM p_load),
checked_all AS (
  SELECT file_name, 'customers' AS kind, line_no, line_id, load_reason FROM c_checked
  UNION ALL
  SELECT file_name, 'payments' AS kind, line_no, line_id, load_reason FROM p_checked),
first_bad AS (
  SELECT file_name, line_no, load_reason,
    row_number() OVER (PARTITION BY file_name ORDER BY line_no, line_id) AS k
  FROM checked_all WHERE load_reason IS NOT NULL),
verdicts AS (
  SELECT a.file_name, min(a.kind) AS kind, count(*) AS lines, count(a.load_reason) AS malformed,
         count(a.load_reason) = 0 AS accepted,
         min(b.line_no) AS first_bad_line_no, min(b.load_reason) AS first_reason
  FROM checked_all a LEFT JOIN first_bad b ON a.file_name = b.file_name AND b.k = 1
  GROUP BY a.file_name)
