SELECT snapshot, source_month, in_window FROM folder_months
