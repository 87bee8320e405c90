"""End-to-end jobs.

Every job here takes a session and the folder that holds the stored tables
(``<folder>/<table>.parquet``), reads what it needs with the declared schemas,
and returns the result as a DataFrame.  Jobs that must write (upserts, stream
sinks) write under the session's shared checkpoint folder and return the
written table read back.
"""
