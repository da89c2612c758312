SELECT * FROM dq_results WHERE check_type = 'Distribution Check'
