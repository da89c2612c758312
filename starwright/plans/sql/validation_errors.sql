SELECT table_name, column_name, check_type, description, affected_rows FROM dq_results WHERE status = 'Error'
