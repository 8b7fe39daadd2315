"""The core accounting job: extract a snapshot, validate it, upsert it and report on it."""
