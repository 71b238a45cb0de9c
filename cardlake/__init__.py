"""cardlake: Spark DataFrame jobs for customer, card-transaction and loan data.

The package is a set of plain functions that take and return DataFrames or
Columns, so they chain with ``DataFrame.transform``:

* ``functions``  - column expressions (text cleaning, validation, money, arrays, JSON, XML)
* ``operators``  - table operators (projections, joins, aggregates, profiling, ordering, upkeep)
* ``sources``    - readers and writers (files, JDBC, HTTP pages, landed feed lines)
* ``plans``      - the cleaning pipelines and reports composed from the operators
* ``streaming``  - Structured Streaming jobs over landed feed files and edit streams
* ``jobs``       - entry points ``job(spark, tables_dir)`` that read the raw tables and run a plan
"""

__version__ = "0.1.0"
