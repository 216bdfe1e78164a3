"""Event-time analytics for an online shop's logs, written as Spark DataFrame jobs.

The package turns raw shop logs (behaviour events, web-server lines, marketing
actions, ad clicks, logins, orders, payment receipts and message-queue records)
into trending-item and trending-page rankings, page-view and visitor counts,
marketing and ad statistics, click-fraud blacklists, login alerts, order
timeouts and payment reconciliation.

Layout:

* ``functions``  - column expressions (strict integer parsing, event time, hashes).
* ``sources``    - table loading, line parsers with quarantine, queue records.
* ``operators``  - reusable DataFrame operators (windows, ranking, ordered scans,
  caps, event sequences, interval matching, late data, routed outputs).
* ``plans``      - the named jobs: each reads the shop tables from a folder and
  returns its result DataFrame.
* ``streaming``  - Structured Streaming forms of the jobs.
* ``llm``        - operators that prepare text corpora as training data.
"""

__version__ = "0.1.0"
