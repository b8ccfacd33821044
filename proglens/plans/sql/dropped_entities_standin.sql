SELECT DISTINCT o_custkey AS entity_id FROM orders o WHERE year(o_orderdate) = 1999 AND o_totalprice IS NOT NULL
  AND o_custkey IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM orders n WHERE n.o_custkey = o.o_custkey AND year(n.o_orderdate) = 2000 AND n.o_totalprice IS NOT NULL)
