"""Jobs: per-query entry points and the stored-table refresh plans."""
