SELECT * EXCLUDE (fetched_at) FROM fetched_highway_counts
