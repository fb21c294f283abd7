-- The edges of the table "rings".
SELECT name, ring[i].x AS x0, ring[i].y AS y0, ring[i + 1].x AS x1, ring[i + 1].y AS y1,
       list_min([p.x FOR p IN ring]) AS west
FROM (SELECT *, unnest(range(1, len(ring))) AS i FROM rings)
