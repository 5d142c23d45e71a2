"""shelfmatch: find duplicate catalogue records by their metadata, on Spark.

Every step is a function that takes and returns DataFrames, so the steps
compose into whole jobs (see ``shelfmatch.plans.jobs``) or can be used one by
one.  The heavy work (decoding, JSON parsing, path building, grouping) runs
inside Spark's JVM operators; Python runs on executors only to read files
from a directory tree and to apply Unicode NFC normalization.
"""

__version__ = "0.1.0"
