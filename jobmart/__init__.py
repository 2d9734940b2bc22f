"""jobmart: order-to-invoice analytics for a make-to-order manufacturer, on Spark.

Quotes become jobs, jobs run as production runs, runs ship, and shipments are
invoiced.  The package reads those tables as Spark DataFrames and builds
reports on revenue, cost, profit, returns and business-day delays; checks the
tables against key, reference and format rules; and loads batches of staged
new jobs while logging the rows it rejects.

Layout:

* ``sources``   -- declared table schemas, table reads and writes, batch commits
* ``functions`` -- column-level helpers: business days, exact ratios, ranks
* ``operators`` -- reusable DataFrame operators: checked broadcast, de-duplication,
                   data-quality checks, surrogate keys
* ``plans``     -- the reports and jobs, one function per query
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

from jobmart.sources.tables import Warehouse

__all__ = ["Warehouse"]
