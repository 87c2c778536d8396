"""DataFrame-to-DataFrame steps over envelope records, crawl pages, the fetch log and the warehouse."""
