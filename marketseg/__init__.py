"""marketseg: housing affordability and market segmentation as Spark DataFrame jobs.

The package reads monthly apartment offer snapshots, published district
statistics and district boundary features, cleans and joins them, measures
affordability and liquidity, groups markets with distributed k-means under
stable ranked labels, and produces map-ready tables.

Layout:
  functions/  column expressions (parsing, names, dates, rounding, text)
  sources/    readers and writers for the input tables and result layers
  operators/  reusable DataFrame operators (dedup, exact medians, k-means, matching)
  plans/      end-to-end jobs that compose the operators
  streaming/  Structured Streaming versions of the offer jobs
"""

__version__ = "0.1.0"
