"""Whole jobs over a folder of tables: each takes ``(spark, tables_dir)``.

``tables_dir`` holds ``<name>.parquet`` for match_details, match_files,
match_listing, match_log_messages, event_index and hero_catalog. Jobs that
write do so under a fresh run folder in the shared checkpoint folder.
"""
