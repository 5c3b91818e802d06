WITH lines AS (
  SELECT DISTINCT pri_customerid AS i, pri_assy AS a, pri_newcostchk AS mode
  FROM pri WHERE pri_customerid IS NOT NULL AND pri_assy IS NOT NULL
), stored AS (
  SELECT DISTINCT 'asp' AS target, asp_id AS i, asp_vendormaterialno AS a FROM asp
  UNION SELECT DISTINCT 'aspnum', aspnum_id, aspnum_num FROM aspnum
), even AS (
  SELECT *, translate(trim(i, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS ei,
    translate(trim(a, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS ea
  FROM stored
), missing AS (
  SELECT DISTINCT target, i, a,
    translate(trim(i, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS ei,
    translate(trim(a, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS ea
  FROM lines, (VALUES ('asp'), ('aspnum')) t(target)
  WHERE mode IN ('Y1', 'Y2') AND (target, i, a) NOT IN (SELECT (target, i, a) FROM stored)
)
SELECT m.target, m.i, m.a, e.i, e.a, (e.i, e.a) IN (SELECT (i, a) FROM lines)
FROM missing m JOIN even e ON m.target = e.target
  AND ((m.ei = e.ei AND damerau_levenshtein(m.ea, e.ea) = 1) OR (m.ea = e.ea AND damerau_levenshtein(m.ei, e.ei) = 1))
