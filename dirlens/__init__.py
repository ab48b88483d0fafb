"""dirlens: turn captured pages of a web directory of tools into a clean catalog with Spark.

The package reads a table (or stream) of captured HTML pages and derives, with DataFrame
operations, the category taxonomy, the tool cards of listing pages, a deduplicated and
enriched catalog, its CSV and JSON exports, and analytics over the crawl's own logs.

Layout:
    sources/    reading captures, parsing HTML into element arrays, CSV/JSON sinks
    functions/  shared column expressions (trimming, patterns, title case, element lookups)
    operators/  DataFrame -> DataFrame building blocks (taxonomy, cards, catalog, details, runs)
    plans/      whole jobs composed from operators, reading tables from a folder
    streaming/  Structured Streaming versions of the incremental jobs
"""

from dirlens.site import SiteProfile, DEFAULT_SITE

__all__ = ["SiteProfile", "DEFAULT_SITE"]
