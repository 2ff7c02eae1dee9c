"""dropload: turn business file drops into analysis-ready Spark tables.

The library reads delivered files (ZIP archives of XML or JSON, dBase tables,
Excel workbooks, CSV and fixed-width text) as DataFrames, decodes them on the
executors, and writes dated Parquet snapshots, CSV, JSON Lines and text
exports.  Manifest and ledger tables track which files arrived, which feed
they belong to and which failed.

Functions that run Python on executors (archive, XML, dBase and workbook
decoders) are pickled by value, so workers need no installed copy of the
package; on a cluster it may still be shipped as a wheel for speed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["sources", "sinks", "functions", "operators", "plans", "streaming"]
