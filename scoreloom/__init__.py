"""scoreloom: clean, load and report standardized-test results on Spark.

Subpackages:

* ``functions`` - column expressions: the cleaners and the loader's typing rules.
* ``operators`` - DataFrame operators: cleaning, table loads, reports.
* ``sources`` - readers and writers: Parquet tables, raw tab-separated files, versioned table store.
* ``plans`` - whole jobs: the nightly load, file cleaning, reload checks.
* ``streaming`` - Structured Streaming jobs that apply deliveries one at a time.
"""

__version__ = "0.1.0"
