SELECT status, count(*) AS links, (row_number() OVER (ORDER BY count(*) DESC, status))::INT AS size_rank
FROM link_ledger GROUP BY status
