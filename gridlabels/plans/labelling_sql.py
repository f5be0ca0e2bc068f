"""Reference SQL (DuckDB dialect) for the placement and labelling jobs.

Used by the tests as an independent, brute-force statement of what the jobs
return: every record is tested against every edge of every county part whose
bounding box holds it, with no grid.  Views ``outage_records`` and
``county_shapes`` must be registered; the session time zone must be UTC.
"""

# Records with a row id, parsed UTC time and NaN coordinates as null, plus the
# code-placed and point-placed rows (one row per record and county).
PLACED_RECORDS_CTE = r"""
recs AS (
  SELECT row_number() OVER () AS rid, r.*,
         timezone('UTC', TRY_CAST(r.observed_at AS TIMESTAMPTZ)) AS ts,
         starts_with(coalesce(r.area_name, ''), 'FIPS:') AS precoded,
         (r.latitude IS NOT NULL AND r.longitude IS NOT NULL
          AND NOT isnan(r.latitude) AND NOT isnan(r.longitude)) AS located
  FROM outage_records r
),
parts AS (
  SELECT fips, unnest(polygons) AS rings, generate_subscripts(polygons, 1) AS part
  FROM county_shapes
),
rings AS (
  SELECT fips, part, unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_no FROM parts
),
edges AS (
  SELECT fips, part, ring_no, ring[i][1] AS x1, ring[i][2] AS y1,
         ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
  FROM rings, range(1, len(ring)) t(i)
),
boxes AS (
  SELECT fips, part, min(v[1]) AS xmin, max(v[1]) AS xmax, min(v[2]) AS ymin, max(v[2]) AS ymax
  FROM (SELECT fips, part, unnest(ring) AS v FROM rings WHERE ring_no = 1)
  GROUP BY fips, part
),
cand AS (
  SELECT r.rid, r.longitude AS x, r.latitude AS y, b.fips, b.part
  FROM recs r JOIN boxes b
    ON r.longitude BETWEEN b.xmin AND b.xmax AND r.latitude BETWEEN b.ymin AND b.ymax
  WHERE NOT r.precoded AND r.located
),
ring_tests AS (
  SELECT c.rid, c.fips, c.part, e.ring_no,
         sum(CASE WHEN (e.y1 > c.y) <> (e.y2 > c.y)
                   AND c.x < e.x1 + (c.y - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
                  THEN 1 ELSE 0 END) AS crossings,
         bool_or((c.x - e.x1) * (e.y2 - e.y1) = (c.y - e.y1) * (e.x2 - e.x1)
                 AND c.x BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                 AND c.y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS touches
  FROM cand c JOIN edges e ON c.fips = e.fips AND c.part = e.part
  GROUP BY ALL
),
part_tests AS (
  SELECT rid, fips, part,
         bool_or(ring_no = 1 AND crossings % 2 = 1) AS in_outer,
         bool_or(ring_no > 1 AND crossings % 2 = 1) AS in_hole,
         bool_or(touches) AS on_boundary
  FROM ring_tests GROUP BY ALL
),
point_placed AS (
  SELECT DISTINCT rid, fips FROM part_tests WHERE in_outer AND NOT in_hole AND NOT on_boundary
),
placed AS (
  SELECT r.*, CASE WHEN length(substr(r.area_name, 6)) >= 5 THEN substr(r.area_name, 6)
                   ELSE lpad(substr(r.area_name, 6), 5, '0') END AS fips
  FROM recs r WHERE r.precoded
  UNION ALL
  SELECT r.*, p.fips FROM recs r JOIN point_placed p USING (rid)
),
labels AS (
  SELECT fips, time_block, CAST(sum(peak) AS BIGINT) AS customers_out,
         CAST(sum(peak) >= 100 AS INTEGER) AS outage_flag
  FROM (SELECT fips, date_trunc('hour', ts) AS time_block, utility_id, max(customers_out) AS peak
        FROM placed WHERE ts IS NOT NULL AND customers_out IS NOT NULL GROUP BY ALL)
  GROUP BY ALL
)
"""

COUNTY_HOUR_LABELS_SQL = "WITH " + PLACED_RECORDS_CTE + " SELECT * FROM labels"

PLACE_RECORDS_SQL = ("WITH " + PLACED_RECORDS_CTE + """
SELECT pass_id, utility_id, observed_at, customers_out,
       CASE WHEN isnan(latitude) THEN 'NaN'::DOUBLE ELSE latitude END AS latitude, longitude,
       area_name, source_platform, raw_id, fips FROM placed""")

PLACEMENT_AUDIT_SQL = ("WITH " + PLACED_RECORDS_CTE + """
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE precoded) AS n_precoded,
       count(*) FILTER (WHERE NOT precoded AND NOT located) AS n_no_location,
       count(*) FILTER (WHERE NOT precoded AND located
                        AND rid NOT IN (SELECT rid FROM point_placed)) AS n_outside,
       count(*) FILTER (WHERE NOT precoded AND located
                        AND rid IN (SELECT rid FROM point_placed)) AS n_point_placed
FROM recs""")

UTILITY_PEAKS_SQL = ("WITH " + PLACED_RECORDS_CTE + """
SELECT fips, date_trunc('hour', ts) AS time_block, utility_id, max(customers_out) AS peak
FROM placed WHERE ts IS NOT NULL AND customers_out IS NOT NULL GROUP BY ALL""")

SNAPSHOT_TOTAL_LABELS_SQL = ("WITH " + PLACED_RECORDS_CTE + """
, totals AS (
  SELECT fips, utility_id, ts, sum(customers_out) AS total FROM placed
  WHERE ts IS NOT NULL AND customers_out IS NOT NULL GROUP BY ALL
), peaks AS (
  SELECT fips, date_trunc('hour', ts) AS time_block, utility_id, max(total) AS peak
  FROM totals GROUP BY ALL
)
SELECT fips, time_block, CAST(sum(peak) AS BIGINT) AS customers_out,
       CAST(sum(peak) >= 100 AS INTEGER) AS outage_flag FROM peaks GROUP BY ALL""")

LABEL_RATE_SQL = ("WITH " + PLACED_RECORDS_CTE + """
SELECT count(*) AS n_labels, count(*) FILTER (WHERE outage_flag = 1) AS n_flagged,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE outage_flag = 1)) / count(*) END AS positive_rate
FROM labels""")

STATE_HOUR_OUTAGES_SQL = ("WITH " + PLACED_RECORDS_CTE + """
SELECT substr(fips, 1, 2) AS state_fp, time_block, CAST(sum(customers_out) AS BIGINT) AS customers_out,
       count(*) AS n_counties, count(*) FILTER (WHERE outage_flag = 1) AS n_flagged
FROM labels GROUP BY ALL""")

COUNTY_COVERAGE_SQL = ("WITH " + PLACED_RECORDS_CTE + """
SELECT c.fips, c.name, c.state_fp, max(l.customers_out) AS peak_customers_out
FROM county_shapes c LEFT JOIN labels l ON l.fips = c.fips GROUP BY ALL""")
