"""salespulse: sales-performance analytics for a drone dealer network, on Spark.

Reads CRM, field-visit, closed-deal, monthly store-result and sales-rep KPI
tables; cleans them; builds lead -> demo -> sale funnels; tracks zero-sales
streaks and KPI drops; raises red and amber alerts; profiles the market; and
writes the weekly report as one dataset per section.

Every operator is a pure ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst plans it and the same code runs on a
laptop or a cluster.
"""

__version__ = "0.1.0"
