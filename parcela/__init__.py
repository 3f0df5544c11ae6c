"""parcela: geolocated delivery-order analytics on Spark.

Orders arrive as a raw JSON feed, land as typed rows (bronze), are
deduplicated and enriched with district and postal zone (silver) and feed a
set of sales, commission and quality reports (gold).  Every operator is a
DataFrame -> DataFrame function, so jobs chain with ``DataFrame.transform``
and Catalyst sees the whole plan.

Packages:

* ``parcela.sources``   - table readers, zone-layer decoders, the feed splitter,
  lake sinks (Parquet layers, catalog tables).
* ``parcela.functions`` - column expressions: date parts, geometry predicates,
  projections, JSON wire format.
* ``parcela.operators`` - dedup, spatial lookup, silver build, ordered scans.
* ``parcela.plans``     - the report and audit queries, gold refresh, synthetic
  order generation.
* ``parcela.streaming`` - Structured Streaming jobs: feed ingest, silver upsert,
  live reports.
"""

import sys

from pyspark import cloudpickle

__all__ = ["__version__"]

__version__ = "0.1.0"

# Ship the small per-row helpers with the functions that use them, so Python
# workers need no copy of this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
