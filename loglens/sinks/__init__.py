"""Writers: tuple text, JSON, per-key files, partitioned tables, keyed stores, JDBC."""
