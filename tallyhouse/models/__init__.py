"""Statistical models learned from the snapshot history."""
