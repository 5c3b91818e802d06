WITH RECURSIVE uses AS (
  SELECT DISTINCT {'i': p.pri_customerid, 'a': p.pri_assy} AS up, {'i': l.asp_id, 'a': l.asp_vendormaterialno} AS down
  FROM links l JOIN pri p USING (pri_nbr)
  WHERE p.pri_customerid IS NOT NULL AND p.pri_assy IS NOT NULL
), reach AS (
  SELECT up, down FROM uses
  UNION
  SELECT u.up, r.down FROM uses u JOIN reach r ON u.down = r.up
), looped AS (
  SELECT r.up AS node, min(r.down) AS part, count(*) AS loop_size
  FROM reach r JOIN reach b ON r.up = b.down AND r.down = b.up
  GROUP BY r.up
), nodes AS (
  SELECT node, coalesce(part, node) AS part, coalesce(loop_size, 0) AS loop_size
  FROM (SELECT up AS node FROM uses UNION SELECT down FROM uses) LEFT JOIN looped USING (node)
), steps AS (
  SELECT DISTINCT a.part AS up, b.part AS down
  FROM uses JOIN nodes a ON a.node = up JOIN nodes b ON b.node = down
  WHERE a.part <> b.part
), walks AS (
  SELECT part, 0 AS level FROM nodes
  UNION
  SELECT s.down, w.level + 1 FROM walks w JOIN steps s ON s.up = w.part
)
SELECT node.i, node.a, max(level), any_value(loop_size) FROM nodes JOIN walks USING (part) GROUP BY node
