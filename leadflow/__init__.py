"""leadflow: call and lead reconciliation on Apache Spark.

The package turns raw operational feeds (carrier call reports, answering-service
message workbooks, web-form submissions, a client directory, a toll map and a
historical billing extract) into typed tables, and answers two questions over
them: which leads can be billed, exactly once per caller, account and practice;
and what became of each call.

Layout:

* ``functions``  column expressions (time zones, strict parsing, text clean-up)
* ``sources``    parsers that turn raw lines, sheet rows, logs, pages and JSON
                 documents into rows
* ``operators``  reusable relational building blocks (keep-first dedupe,
                 distinct-value arrays, last-wins lookups, top-k, components)
* ``plans``      the feed loads, lead reports, audits and analytics
* ``sinks``      table, text and ledger writers
* ``streaming``  incremental versions of the loads and reports
* ``jobs``       one ``(spark, root)`` entry point per report
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
