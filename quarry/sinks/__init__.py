"""Writers: curated tables, upserts, rejects, manifest and catalog registration."""
