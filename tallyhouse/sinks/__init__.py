"""Writers for stored tables and named files. Both are idempotent and neither deletes earlier output."""
