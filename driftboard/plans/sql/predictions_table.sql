-- uses: surviving_copies
SELECT * EXCLUDE (n_copies, first_loaded_at, last_loaded_at)
FROM surviving_copies
