SELECT snapshot, source_month, ok, bad_files, bad_lines, reasons FROM verdicts
