SELECT * FROM dq_results
