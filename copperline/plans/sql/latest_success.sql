SELECT * FROM run_log WHERE status = 'success' ORDER BY id DESC LIMIT 1
