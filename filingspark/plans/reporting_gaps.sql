WITH calendar AS (
  SELECT year, period, row_number() OVER (ORDER BY try_cast(year AS INT), try_cast(period AS INT), year, period) AS place
  FROM (SELECT DISTINCT year, period FROM filer_rows)
), reports AS (
  SELECT f.filerid, c.place, max(coalesce(f.terminate = 'Y', false)) AS ended
  FROM filer_rows f JOIN calendar c USING (year, period)
  WHERE f.filerid <> ''
  GROUP BY ALL
), missed AS (  -- every period without a report after the filer's first one, with the last report before it
  SELECT s.filerid, c.place, (SELECT max(r.place) FROM reports r WHERE r.filerid = s.filerid AND r.place < c.place) AS since
  FROM (SELECT filerid, min(place) AS first FROM reports GROUP BY ALL) s
  JOIN calendar c ON c.place > s.first
  WHERE NOT EXISTS (SELECT 1 FROM reports r WHERE r.filerid = s.filerid AND r.place = c.place)
), gaps AS (
  SELECT filerid, since, min(place) AS low, max(place) AS high, count(*) AS n_missed FROM missed GROUP BY ALL
)
SELECT g.filerid, a.year AS from_year, a.period AS from_period, b.year AS to_year, b.period AS to_period, g.n_missed,
       NOT EXISTS (SELECT 1 FROM reports r WHERE r.filerid = g.filerid AND r.place > g.high) AS is_open
FROM gaps g
JOIN reports l ON l.filerid = g.filerid AND l.place = g.since AND NOT l.ended
JOIN calendar a ON a.place = g.low
JOIN calendar b ON b.place = g.high
