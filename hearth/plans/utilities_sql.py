"""SQL statements (DuckDB dialect) stating what the utility jobs return."""

_PERCENT_LIST = "[" + ", ".join(f"{k / 100}" for k in range(1, 101)) + "]"

PERCENTILES_PER_SERIES = f"""
WITH q AS (SELECT series, quantile_cont(val, {_PERCENT_LIST}) AS qs FROM weighted_values WHERE val IS NOT NULL GROUP BY series)
SELECT series, CAST(k AS INTEGER) AS k, qs[k] AS value FROM q, range(1, 101) r(k)
"""

WEIGHTED_SLICE_MEANS_AND_MEDIANS = """
WITH r AS (SELECT series, val, wgt, obs_id FROM weighted_values WHERE val IS NOT NULL AND wgt IS NOT NULL),
c AS (SELECT *, sum(wgt) OVER (PARTITION BY series ORDER BY val, obs_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(wgt) OVER (PARTITION BY series) AS total FROM r),
p AS (SELECT * FROM c WHERE total > 0),
j AS (SELECT CAST(range AS INTEGER) AS slice FROM range(1, 101))
SELECT p.series, j.slice,
       sum(p.val * greatest(0.0, least(p.cum, j.slice * (p.total / 100)) - greatest(p.cum - p.wgt, (j.slice - 1) * (p.total / 100))))
         / max(p.total / 100) AS mean_value,
       min(CASE WHEN p.cum >= (j.slice - 0.5) * (p.total / 100) THEN p.val END) AS median_value
FROM p, j GROUP BY p.series, j.slice
"""

_FREE = """
w AS (SELECT DISTINCT person_id, work_day, day_start, day_end FROM work_hours),
b AS (SELECT DISTINCT person_id, slot_start, slot_end FROM busy_slots WHERE slot_end > slot_start),
c AS (SELECT DISTINCT w.person_id, w.work_day, w.day_start, w.day_end,
             greatest(b.slot_start, w.day_start) AS s, least(b.slot_end, w.day_end) AS e
      FROM w JOIN b ON w.person_id = b.person_id AND b.slot_start < w.day_end AND b.slot_end > w.day_start),
g AS (SELECT *, coalesce(max(e) OVER (PARTITION BY person_id, work_day ORDER BY s, e
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), day_start) AS prev FROM c),
free AS (
  SELECT person_id, work_day, prev AS free_start, s AS free_end FROM g WHERE s > prev
  UNION ALL
  SELECT person_id, work_day, max(e), day_end FROM c GROUP BY person_id, work_day, day_end HAVING day_end > max(e)
  UNION ALL
  SELECT w.person_id, w.work_day, w.day_start, w.day_end FROM w
  WHERE w.day_end > w.day_start AND NOT EXISTS (SELECT 1 FROM c WHERE c.person_id = w.person_id AND c.work_day = w.work_day))
"""

FREE_INTERVALS_PER_DAY = f"WITH {_FREE} SELECT person_id, work_day, free_start, free_end FROM free"

COMMON_FREE_WINDOWS = f"""
WITH {_FREE}
SELECT DISTINCT r.request_id, greatest(a.free_start, b.free_start) AS slot_start, least(a.free_end, b.free_end) AS slot_end
FROM meeting_requests r
JOIN free a ON a.person_id = r.person_a AND a.work_day = r.work_day
JOIN free b ON b.person_id = r.person_b AND b.work_day = r.work_day
WHERE a.free_start < b.free_end AND a.free_end > b.free_start
  AND epoch_us(least(a.free_end, b.free_end)) - epoch_us(greatest(a.free_start, b.free_start)) >= CAST(r.minutes AS BIGINT) * 60000000
"""
