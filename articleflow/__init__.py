"""articleflow: Spark jobs that turn stored crawl pages and JSON article
envelopes into clean, validated warehouse tables, and report on them.

Subpackages:

* ``functions`` -- column functions (text metrics, URLs, timestamps) and the
  HTML reader used on stored pages;
* ``sources`` -- envelope parsing, table readers, writers and snapshots;
* ``operators`` -- DataFrame-to-DataFrame steps (records, crawl pages, fetch
  log, warehouse reports, similarity);
* ``plans`` -- end-to-end jobs that validate, write and report metrics;
* ``streaming`` -- Structured Streaming versions of the loads and fetch reports.
"""

__version__ = "0.1.0"
