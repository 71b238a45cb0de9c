"""Job entry points: ``job(spark, tables_dir, **params)`` reads raw tables and returns a result DataFrame.

Jobs that write (cleaned files, table versions) put their output in a new
folder below the session's shared checkpoint folder and return what they wrote,
read back.
"""
