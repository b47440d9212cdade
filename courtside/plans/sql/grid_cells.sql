-- Cells of the 8 x 8 four-level grid over the bounding box covered by each shape's box, at the
-- deepest level where the box covers at most 16 cells, else level 1.
WITH v AS (SELECT unnest(vertices) AS p FROM shapes WHERE vertices IS NOT NULL),
b AS (SELECT min(p.x) AS bx0, min(p.y) AS by0, max(p.x) AS bx1, max(p.y) AS by1 FROM v),
boxes AS (
  SELECT object_id,
         list_min(list_transform(vertices, lambda q: q.x)) AS x0,
         list_min(list_transform(vertices, lambda q: q.y)) AS y0,
         list_max(list_transform(vertices, lambda q: q.x)) AS x1,
         list_max(list_transform(vertices, lambda q: q.y)) AS y1
  FROM shapes),
levels AS (SELECT level, CAST(pow(8, level) AS BIGINT) AS n FROM generate_series(1, 4) t(level)),
spans AS (
  SELECT object_id, level,
    CASE WHEN bx1 - bx0 <= 0 THEN 0 ELSE least(greatest(floor((x0 - bx0) * CAST(n AS DOUBLE) / (bx1 - bx0)), 0), n - 1) END AS cx0,
    CASE WHEN bx1 - bx0 <= 0 THEN 0 ELSE least(greatest(floor((x1 - bx0) * CAST(n AS DOUBLE) / (bx1 - bx0)), 0), n - 1) END AS cx1,
    CASE WHEN by1 - by0 <= 0 THEN 0 ELSE least(greatest(floor((y0 - by0) * CAST(n AS DOUBLE) / (by1 - by0)), 0), n - 1) END AS cy0,
    CASE WHEN by1 - by0 <= 0 THEN 0 ELSE least(greatest(floor((y1 - by0) * CAST(n AS DOUBLE) / (by1 - by0)), 0), n - 1) END AS cy1
  FROM boxes, b, levels
  WHERE x0 IS NOT NULL),
chosen AS (
  SELECT object_id,
         coalesce(max(level) FILTER (WHERE (cx1 - cx0 + 1) * (cy1 - cy0 + 1) <= 16), 1) AS level
  FROM spans GROUP BY object_id),
placed AS (SELECT s.* FROM spans s JOIN chosen c USING (object_id, level))
SELECT object_id, CAST(level AS INTEGER) AS level, CAST(cx AS INTEGER) AS cell_x,
       CAST(cy AS INTEGER) AS cell_y
FROM placed, range(CAST(cx0 AS BIGINT), CAST(cx1 AS BIGINT) + 1) r1(cx),
     range(CAST(cy0 AS BIGINT), CAST(cy1 AS BIGINT) + 1) r2(cy)
