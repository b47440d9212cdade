-- Smallest and largest x and y over every vertex of every shape.
WITH v AS (SELECT unnest(vertices) AS p FROM shapes WHERE vertices IS NOT NULL)
SELECT min(p.x) AS min_x, min(p.y) AS min_y, max(p.x) AS max_x, max(p.y) AS max_y FROM v
