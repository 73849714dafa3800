SELECT file_id, snapshot, volume, source_month, dataset, force_slug, size_bytes FROM members
