"""noticekit: patron notification feeds for a library circulation system, built on Spark.

The package turns snapshots of a library's catalogue and circulation tables into the
feeds an SMS notification vendor consumes (subscriber list, hold-ready, due-soon and
overdue notices), plus the reports, audits, run-ledger and streaming jobs around them.
Every job is a lazy DataFrame plan; nothing is collected to the driver.
"""

__version__ = "0.1.0"
