"""marketlane: a marketplace sales warehouse on Apache Spark.

Raw change extracts go through bronze, silver and gold tables. On top of them
run revenue, buyer, currency and cash-flow analyses, data-quality checks,
incremental refreshes and change streams. ``marketlane.jobs`` holds one
runnable job per query.
"""
