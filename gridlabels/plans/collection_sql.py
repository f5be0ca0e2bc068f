"""Reference SQL (DuckDB dialect) for collection-log and snapshot-listing jobs.

Independent statements of what the jobs return, used by the tests.  Views
``outage_records``, ``collect_log`` and ``snapshot_files`` must be
registered; the session time zone must be UTC.
"""

SNAPSHOT_SUMMARY_SQL = """
SELECT pass_id, utility_id, count(*) AS n_records, CAST(sum(customers_out) AS BIGINT) AS customers_total
FROM outage_records GROUP BY ALL"""

PASS_SUMMARY_SQL = """
SELECT pass_id, max(pass_ts) AS pass_ts,
       CAST(coalesce(sum(n_records) FILTER (WHERE status = 'ok'), 0) AS BIGINT) AS n_records,
       count(*) FILTER (WHERE status = 'ok') AS n_ok,
       count(*) FILTER (WHERE status = 'fail') AS n_failed,
       count(*) FILTER (WHERE status = 'skip') AS n_skipped
FROM collect_log GROUP BY ALL"""

FAILURE_REASON_COUNTS_SQL = """
SELECT utility_id, status,
       CASE WHEN reason IS NULL THEN NULL
            WHEN strpos(reason, ':') > 0 THEN trim(substr(reason, 1, strpos(reason, ':') - 1))
            ELSE trim(reason) END AS reason_kind,
       count(*) AS n, min(pass_ts) AS first_seen, max(pass_ts) AS last_seen
FROM collect_log WHERE status IN ('fail', 'skip') GROUP BY ALL"""

# A pass is a file named exactly snapshot_<yyyyMMdd>T<HHmmss>Z.parquet with a valid stamp.
LIST_PASSES_SQL = """
SELECT pass_id, pass_ts FROM (
  SELECT regexp_extract(file_name, '^snapshot_([0-9]{8}T[0-9]{6}Z)\\.parquet$', 1) AS pass_id,
         try_strptime(regexp_extract(file_name, '^snapshot_([0-9]{8}T[0-9]{6}Z)\\.parquet$', 1),
                      '%Y%m%dT%H%M%SZ') AS pass_ts
  FROM snapshot_files)
WHERE pass_id <> '' AND pass_ts IS NOT NULL"""

CADENCE_COVERAGE_SQL = """
SELECT utility_id, min(pass_ts) AS first_pass, max(pass_ts) AS last_pass,
       (epoch_us(max(pass_ts)) - epoch_us(min(pass_ts))) / 60000000.0 AS span_minutes,
       count(DISTINCT pass_ts) AS actual,
       CAST(floor((epoch_us(max(pass_ts)) - epoch_us(min(pass_ts))) / 60000000.0 / 60) + 1 AS BIGINT)
         AS expected,
       count(DISTINCT pass_ts) / (floor((epoch_us(max(pass_ts)) - epoch_us(min(pass_ts))) / 60000000.0 / 60) + 1)
         AS coverage
FROM collect_log GROUP BY ALL"""

CADENCE_GAPS_SQL = """
WITH passes AS (""" + LIST_PASSES_SQL + """),
pairs AS (SELECT lag(pass_ts) OVER (ORDER BY pass_ts) AS gap_start, pass_ts AS gap_end FROM passes)
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 AS gap_minutes,
       CAST(floor((epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 / 60) - 1 AS BIGINT) AS missed
FROM pairs WHERE gap_start IS NOT NULL
  AND (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 > 90"""
