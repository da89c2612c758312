SELECT status, count(*) AS checks,
       CAST(CASE status WHEN 'Error' THEN 1 WHEN 'Advertencia' THEN 2 WHEN 'Informativo' THEN 3 ELSE 4 END AS INTEGER) AS rank
FROM dq_results GROUP BY status
