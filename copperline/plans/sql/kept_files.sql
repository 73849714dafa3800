-- Member files the raw tables hold: for each month, the newest snapshot in which it passed.
-- Row ids hold a file number of 32 bits: larger file ids count down from -1.
SELECT m.file_id, m.dataset, m.source_month, m.snapshot,
       CASE WHEN m.file_id BETWEEN 0 AND 2147483647 THEN m.file_id
            ELSE -row_number() OVER (PARTITION BY m.file_id BETWEEN 0 AND 2147483647 ORDER BY m.file_id) END AS file_no
FROM members m
WHERE m.snapshot = (SELECT max(v.snapshot) FROM verdicts v WHERE v.ok AND v.source_month = m.source_month)
