"""Row-level operators on feeds and raw tables: deduplication, validation, integrity checks and deletions."""
