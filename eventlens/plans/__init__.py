"""Query jobs over the stored tables: each takes (spark, tables_dir)."""
