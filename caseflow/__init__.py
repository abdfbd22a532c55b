"""caseflow: public-health time-series reporting on Apache Spark.

The package turns landed statistical feeds (daily regional reports, a case
tracker document, weekly and yearly statistics exports, lab test counts,
knowledge-base claims, workbooks and portal web pages) into dashboard-ready
tables.  Every operator is a function from DataFrames to a DataFrame, so the
whole computation stays a Catalyst plan that runs on any Spark cluster.

Sub-packages:

* ``functions`` - column expressions (date parsing, numeric text, URLs).
* ``operators`` - keyed time-series and relational building blocks.
* ``sources``   - readers and writers (CSV, JSON, workbooks, HTML, JDBC,
  versioned Parquet tables).
* ``plans``     - the reporting jobs composed from the operators.
* ``streaming`` - continuous ingestion of the regional feed.
"""

__version__ = "0.1.0"
