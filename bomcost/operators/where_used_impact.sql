WITH RECURSIVE uses AS (
  SELECT DISTINCT p.pri_customerid AS user_id, p.pri_assy AS user_assy, l.asp_id, l.asp_vendormaterialno
  FROM links l JOIN pri p USING (pri_nbr)
  WHERE p.pri_customerid IS NOT NULL AND p.pri_assy IS NOT NULL
), reach AS (
  SELECT * FROM uses
  UNION
  SELECT u.user_id, u.user_assy, r.asp_id, r.asp_vendormaterialno
  FROM uses u JOIN reach r ON u.asp_id = r.user_id AND u.asp_vendormaterialno = r.user_assy
), sizes AS (
  SELECT pri_customerid AS user_id, pri_assy AS user_assy, count(*) AS n_lines FROM pri GROUP BY ALL
), direct AS (
  SELECT asp_id, asp_vendormaterialno, count(*) AS direct_users FROM uses GROUP BY ALL
)
SELECT asp_id, asp_vendormaterialno, any_value(direct_users), count(*), sum(n_lines)::BIGINT,
  bool_or(user_id = asp_id AND user_assy = asp_vendormaterialno)
FROM reach JOIN sizes USING (user_id, user_assy) JOIN direct USING (asp_id, asp_vendormaterialno)
GROUP BY asp_id, asp_vendormaterialno
