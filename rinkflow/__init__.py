"""rinkflow: turn raw JSON sports feeds into queryable, searchable Spark tables.

Layers:
  sources    read raw feed tables and land documents (bronze)
  functions  column-level helpers: JSON access, text formatting, vector math
  operators  generic DataFrame operators: dedup, upsert, top-k, vector search
  plans      the hockey data model: silver flattening, gold aggregates,
             narratives, search, logs and quality checks
  streaming  Structured Streaming jobs that keep the tables current
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialise this package's functions by value in Python UDFs, so
    executors do not need the package installed to run them."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
