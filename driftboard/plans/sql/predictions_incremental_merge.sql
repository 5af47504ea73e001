-- uses: surviving_copies
SELECT * EXCLUDE (event_type, platform_name, row_fingerprint)
FROM surviving_copies
