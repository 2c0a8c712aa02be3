"""The reports: lottery token counts, taxi totals and net earnings, delivered-file
parsing, writing jobs and the current-trip upsert table."""
