"""Column expressions shared by the jobs (donor key, resolved state, labels, buckets)."""
