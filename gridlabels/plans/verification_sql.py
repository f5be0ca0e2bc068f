"""Reference SQL (DuckDB dialect) for the jobs that compare labels with the official series.

Builds on the brute-force labels of ``labelling_sql``; views
``outage_records``, ``county_shapes`` and ``official_county_hours`` must be
registered and the session time zone must be UTC.
"""

from gridlabels.plans.labelling_sql import PLACED_RECORDS_CTE

PAIRS_CTE = PLACED_RECORDS_CTE + """,
official AS (
  SELECT CASE WHEN length(CAST(fips AS VARCHAR)) >= 5 THEN CAST(fips AS VARCHAR)
              ELSE lpad(CAST(fips AS VARCHAR), 5, '0') END AS fips,
         timezone('UTC', time_block) AS time_block, CAST(customers_out AS DOUBLE) AS customers_out
  FROM official_county_hours
),
pairs AS (
  SELECT l.fips, l.time_block, l.customers_out AS customers_out_scraped,
         o.customers_out AS customers_out_official
  FROM labels l JOIN official o ON l.fips = o.fips AND l.time_block = o.time_block
)
"""

ALIGN_SERIES_SQL = "WITH " + PAIRS_CTE + " SELECT * FROM pairs"

COVERAGE_RATIO_SQL = "WITH " + PAIRS_CTE + """
SELECT count(*) AS n_overlap, count(DISTINCT fips) AS n_counties,
       avg(customers_out_scraped) AS mean_a, avg(customers_out_official) AS mean_b,
       CASE WHEN coalesce(sum(customers_out_official), 0) = 0 THEN NULL
            ELSE sum(customers_out_scraped) / sum(customers_out_official) END AS ratio
FROM pairs"""

FLAG_AGREEMENT_SQL = "WITH " + PAIRS_CTE + """
SELECT count(*) AS n_pairs,
       CASE WHEN count(*) = 0 THEN NULL ELSE
         avg(CASE WHEN (customers_out_scraped >= 100) = coalesce(customers_out_official >= 100, false)
                  THEN 1.0 ELSE 0.0 END) END AS agreement,
       count(*) FILTER (WHERE coalesce(customers_out_official >= 100, false)
                        AND NOT customers_out_scraped >= 100) AS misses,
       count(*) FILTER (WHERE customers_out_scraped >= 100
                        AND NOT coalesce(customers_out_official >= 100, false)) AS false_alarms
FROM pairs"""
