"""lakeloom: Spark jobs for a small-retail data team.

The library turns raw exports into tables and reports:

* ``sources``   – read sales exports, load files, workbooks and table listings.
* ``functions`` – column expressions: date parsing, surrogate keys, JSON fields, URLs.
* ``operators`` – DataFrame transformations: sales reports, chunked bulk loads,
  schema-migration rules, web-lookup enrichment, distributed ranking.
* ``plans``     – ready-made jobs that read a folder of parquet tables and return
  a result DataFrame, with reference SQL where the result can be stated in SQL.
* ``streaming`` – Structured Streaming versions of the sales report and the loader.

The few steps that run Python on executors (workbook reading, database writes,
float rendering) are serialised together with this package's code, so executors
need no separate installation of it.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
