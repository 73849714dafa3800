SELECT file_id, line_no, dataset, rule, value FROM line_violations
