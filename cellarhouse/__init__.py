"""cellarhouse: a Spark-native warehouse for a wine, food and lodging business.

Raw exports (point-of-sale order lines, a bank feed, an e-mail campaign report,
two daily social-media reports and a list of special events) are loaded into
bronze tables, cleaned into silver facts and dimensions, and summarised into
gold reporting marts, with data-quality checks and data masking on the side.

Every transformation is a function from DataFrames to a DataFrame built from
Spark's own expressions, so Catalyst plans the work and the same code runs on
a laptop or a cluster.

Layout:

* ``sources``    declared schemas, export readers, quarantine, versioned tables
* ``functions``  column expressions (keys, contact rules, rules, calendar, bands)
* ``operators``  DataFrame operators for silver, gold, calendar, checks, reports
* ``plans``      refresh jobs and one job per reporting query
* ``streaming``  incremental ingestion, running totals and upserts
"""

__version__ = "0.3.0"
