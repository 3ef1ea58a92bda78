"""pitchtab: Spark jobs that turn stored soccer-league documents into clean tables.

Two families of input are handled:

* statistics web pages (``stat_pages``): find the player table of each stored
  page, flatten and clean its header, drop repeated header rows, label its
  columns from the glossary printed on the same page, and export it;
* roster documents already decoded into pages (``roster_pages``): carry club
  context from page to page, find roster tables, read classified player
  records and write them by season.

A third input, the archive of season statistics CSV files (``archive_files``),
is read back into one long, typed table.

Everything is expressed with DataFrame operations; Python runs inside tasks
only for the per-document HTML parse and the per-file CSV record split.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside Python tasks (the page parse, file writers, CSV
# record split) are shipped with the task by value, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session"]
