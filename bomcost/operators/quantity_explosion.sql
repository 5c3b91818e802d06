WITH RECURSIVE uses AS (
  SELECT {'i': p.pri_customerid, 'a': p.pri_assy} AS up, {'i': l.asp_id, 'a': l.asp_vendormaterialno} AS down,
    pri_perqty::DOUBLE AS quantity
  FROM (SELECT DISTINCT * FROM links) l JOIN pri p USING (pri_nbr)
  WHERE p.pri_customerid IS NOT NULL AND p.pri_assy IS NOT NULL
), reach AS (
  SELECT up, down FROM uses
  UNION
  SELECT u.up, r.down FROM uses u JOIN reach r ON u.down = r.up
), looped AS (
  SELECT up AS node FROM reach WHERE up = down
), endless AS (
  SELECT up, node AS down FROM reach JOIN looped ON down = node
  UNION SELECT node, down FROM reach JOIN looped ON up = node
  UNION SELECT a.up, b.down FROM reach a JOIN looped ON a.down = node JOIN reach b ON b.up = node
), chains AS (
  SELECT up, down, quantity FROM uses WHERE up NOT IN (FROM looped) AND down NOT IN (FROM looped)
  UNION ALL
  SELECT c.up, u.down, c.quantity * u.quantity
  FROM chains c JOIN uses u ON c.down = u.up WHERE u.down NOT IN (FROM looped)
), summed AS (
  SELECT up, down, CASE WHEN count(*) = count(quantity) THEN sum(quantity) END AS quantity FROM chains GROUP BY ALL
)
SELECT r.up.i, r.up.a, r.down.i, r.down.a, CASE WHEN e.up IS NULL THEN s.quantity END,
  r.up NOT IN (SELECT down FROM uses)
FROM reach r LEFT JOIN summed s USING (up, down) LEFT JOIN endless e USING (up, down)
