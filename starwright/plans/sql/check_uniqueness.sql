SELECT * FROM dq_results WHERE check_type = 'Duplicate Check'
