-- uses: pair_comparisons
SELECT * EXCLUDE (is_new, is_removed, is_latest) FROM pair_comparisons WHERE is_latest
