-- uses: arrivals_incremental_merge
SELECT * EXCLUDE (complete_on)
FROM arrivals_incremental_merge
