SELECT file_id, dataset, missing, extra, reordered FROM header_problems
