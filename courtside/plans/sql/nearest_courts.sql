-- Per place (a shape of one vertex): the five nearest outlines, comparing every place with every court.
WITH s AS (
  SELECT row_number() OVER () AS shape, * FROM (SELECT DISTINCT object_id, vertices FROM shapes)
  WHERE len(vertices) > 0
    AND len(list_filter(vertices, lambda v: v IS NULL OR v.x IS NULL OR v.y IS NULL OR isnan(v.x) OR isnan(v.y))) = 0),
p AS (SELECT object_id AS place_id, vertices[1].x AS x, vertices[1].y AS y FROM s WHERE len(vertices) = 1),
c AS (SELECT *, unnest(range(1, len(vertices) + 1)) AS i FROM s WHERE len(vertices) > 1),
e AS (
  SELECT place_id, x, y, shape, object_id AS court_id, vertices[i].x - x AS x1, vertices[i].y - y AS y1,
         vertices[i % len(vertices) + 1].x - x AS x2, vertices[i % len(vertices) + 1].y - y AS y2
  FROM p CROSS JOIN c),
t AS (
  SELECT *, CASE WHEN x1 = x2 AND y1 = y2 THEN 0 ELSE greatest(0, least(1,
           (x1 * (x1 - x2) + y1 * (y1 - y2)) / ((x2 - x1) ** 2 + (y2 - y1) ** 2))) END AS part
  FROM e),
d AS (
  SELECT place_id, x, y, shape, court_id,
         CASE WHEN count(*) FILTER (WHERE (y1 > 0) <> (y2 > 0)
                AND x1 - y1 * (x2 - x1) / nullif(y2 - y1, 0) > 0) % 2 = 1 THEN 0
              ELSE round(min(sqrt((x1 + part * (x2 - x1)) ** 2 + (y1 + part * (y2 - y1)) ** 2)), 6) END AS distance
  FROM t GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY place_id, x, y ORDER BY distance, court_id) AS pos FROM d)
SELECT place_id, pos::INTEGER AS pos, court_id, distance::DOUBLE AS distance FROM r WHERE pos <= 5
