-- Per BOM column, matched line pairs whose values differ, plus added and deleted lines.
WITH j AS (
    SELECT n.pri_nbr IS NOT NULL AND o.pri_nbr IS NOT NULL AS matched,
        n.pri_nbr IS NULL AS deleted, o.pri_nbr IS NULL AS added,
        n.pri_customerid AS n_pri_customerid, n.pri_assy AS n_pri_assy, n.pri_customer AS n_pri_customer, n.pri_date AS n_pri_date, n.pri_length AS n_pri_length, n.pri_part AS n_pri_part, n.pri_firstname AS n_pri_firstname, n.pri_um AS n_pri_um, n.pri_newcostchk AS n_pri_newcostchk, n.pri_tbprice AS n_pri_tbprice, n.pri_perqty AS n_pri_perqty, n.pri_cost AS n_pri_cost, n.pri_clcost AS n_pri_clcost, n.pri_costflag AS n_pri_costflag, n.pri_newdate AS n_pri_newdate, n.pri_confirmdate AS n_pri_confirmdate, n.pri_verifydate AS n_pri_verifydate,
        o.pri_customerid AS o_pri_customerid, o.pri_assy AS o_pri_assy, o.pri_customer AS o_pri_customer, o.pri_date AS o_pri_date, o.pri_length AS o_pri_length, o.pri_part AS o_pri_part, o.pri_firstname AS o_pri_firstname, o.pri_um AS o_pri_um, o.pri_newcostchk AS o_pri_newcostchk, o.pri_tbprice AS o_pri_tbprice, o.pri_perqty AS o_pri_perqty, o.pri_cost AS o_pri_cost, o.pri_clcost AS o_pri_clcost, o.pri_costflag AS o_pri_costflag, o.pri_newdate AS o_pri_newdate, o.pri_confirmdate AS o_pri_confirmdate, o.pri_verifydate AS o_pri_verifydate
    FROM pri n FULL OUTER JOIN pri_prev o ON n.pri_nbr = o.pri_nbr
),
a AS (
    SELECT count(*) FILTER (WHERE matched) AS compared_rows,
    count(*) FILTER (WHERE added) AS added_rows,
    count(*) FILTER (WHERE deleted) AS deleted_rows,
    count(*) FILTER (WHERE matched AND n_pri_customerid IS DISTINCT FROM o_pri_customerid) AS pri_customerid,
    count(*) FILTER (WHERE matched AND n_pri_assy IS DISTINCT FROM o_pri_assy) AS pri_assy,
    count(*) FILTER (WHERE matched AND n_pri_customer IS DISTINCT FROM o_pri_customer) AS pri_customer,
    count(*) FILTER (WHERE matched AND n_pri_date IS DISTINCT FROM o_pri_date) AS pri_date,
    count(*) FILTER (WHERE matched AND n_pri_length IS DISTINCT FROM o_pri_length) AS pri_length,
    count(*) FILTER (WHERE matched AND n_pri_part IS DISTINCT FROM o_pri_part) AS pri_part,
    count(*) FILTER (WHERE matched AND n_pri_firstname IS DISTINCT FROM o_pri_firstname) AS pri_firstname,
    count(*) FILTER (WHERE matched AND n_pri_um IS DISTINCT FROM o_pri_um) AS pri_um,
    count(*) FILTER (WHERE matched AND n_pri_newcostchk IS DISTINCT FROM o_pri_newcostchk) AS pri_newcostchk,
    count(*) FILTER (WHERE matched AND n_pri_tbprice IS DISTINCT FROM o_pri_tbprice) AS pri_tbprice,
    count(*) FILTER (WHERE matched AND n_pri_perqty IS DISTINCT FROM o_pri_perqty) AS pri_perqty,
    count(*) FILTER (WHERE matched AND n_pri_cost IS DISTINCT FROM o_pri_cost) AS pri_cost,
    count(*) FILTER (WHERE matched AND n_pri_clcost IS DISTINCT FROM o_pri_clcost) AS pri_clcost,
    count(*) FILTER (WHERE matched AND n_pri_costflag IS DISTINCT FROM o_pri_costflag) AS pri_costflag,
    count(*) FILTER (WHERE matched AND n_pri_newdate IS DISTINCT FROM o_pri_newdate) AS pri_newdate,
    count(*) FILTER (WHERE matched AND n_pri_confirmdate IS DISTINCT FROM o_pri_confirmdate) AS pri_confirmdate,
    count(*) FILTER (WHERE matched AND n_pri_verifydate IS DISTINCT FROM o_pri_verifydate) AS pri_verifydate
    FROM j
)
SELECT 'pri_customerid' AS column_name, compared_rows, pri_customerid AS changed_rows, added_rows, deleted_rows FROM a
UNION ALL
SELECT 'pri_assy' AS column_name, compared_rows, pri_assy AS changed_rows, added_rows, deleted_rows FROM a
UNION ALL
SELECT 'pri_customer' AS column_name, compared_rows, pri_customer AS changed_rows, added_rows, deleted_rows FROM a
UNION ALL
SELECT 'pri_date' AS column_name, compared_rows, pri_date AS changed_rows, added_rows, deleted_rows FROM a
UNION ALL
SELECT 'pri_length' AS column_name, compared_rows, pri_length AS changed_rows, added_rows, deleted_rows FROM a
UNION ALL
SELECT 'pri_part' AS column_name, compared_rows, pri_part AS changed_rows, added_rows, deleted_rows FROM a
UNION ALL
SELECT 'pri_firstname' AS column_name, compared_rows, pri_firstname AS changed_rows, added_rows, deleted_rows FROM a
UNION ALL
SELECT 'pri_um' AS column_name, compared_rows, pri_um AS changed_rows, added_rows, deleted_rows FROM a
UNION ALL
SELECT 'pri_newcostchk' AS column_name, compared_rows, pri_newcostchk AS changed_rows, added_rows, deleted_rows FROM a
UNION ALL
SELECT 'pri_tbprice' AS column_name, compared_rows, pri_tbprice AS changed_rows, added_rows, deleted_rows FROM a
UNION ALL
SELECT 'pri_perqty' AS column_name, compared_rows, pri_perqty AS changed_rows, added_rows, deleted_rows FROM a
UNION ALL
SELECT 'pri_cost' AS column_name, compared_rows, pri_cost AS changed_rows, added_rows, deleted_rows FROM a
UNION ALL
SELECT 'pri_clcost' AS column_name, compared_rows, pri_clcost AS changed_rows, added_rows, deleted_rows FROM a
UNION ALL
SELECT 'pri_costflag' AS column_name, compared_rows, pri_costflag AS changed_rows, added_rows, deleted_rows FROM a
UNION ALL
SELECT 'pri_newdate' AS column_name, compared_rows, pri_newdate AS changed_rows, added_rows, deleted_rows FROM a
UNION ALL
SELECT 'pri_confirmdate' AS column_name, compared_rows, pri_confirmdate AS changed_rows, added_rows, deleted_rows FROM a
UNION ALL
SELECT 'pri_verifydate' AS column_name, compared_rows, pri_verifydate AS changed_rows, added_rows, deleted_rows FROM a
