"""Jobs over topic archives: paid orders and their reports, orders, words, changelogs,
notes, events, factors, keyed lines and archive health. Each job has a
``<name>_query(spark, base)`` function reading ``<base>/<topic>.parquet``."""
