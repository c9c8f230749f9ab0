"""jarsight: cookie-consent and marketing-tag audits as Spark DataFrame jobs.

The package turns captured browser observations (cookie jars, network
traffic, console messages, page state) and consent-platform exports into
audit reports: which cookies each site sets before and after consent, which
scripts set them, which tags fire, where pages redirect and link, and which
cookies are categorised differently from a curated registry.

Layout:

* ``sources``   -- readers for stored tables, CSV logs, CMP exports, sitemaps,
                   and the sinks that write tables and text exports.
* ``functions`` -- reusable column expressions (hosts, lifetimes, labels).
* ``operators`` -- ``DataFrame -> DataFrame`` audit operators.
* ``plans``     -- whole jobs of ``(spark, data_dir)`` that read the tables,
                   compose operators and write results.
* ``streaming`` -- Structured Streaming ingestion and incremental reports.
"""

__version__ = "0.1.0"
