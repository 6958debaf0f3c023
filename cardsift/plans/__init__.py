"""Named queries. Each takes a session and the folder of the input tables, and returns a ``DataFrame``.

A query that stores tables or files does so in scratch space, which lasts as long as the application. To
keep such results, call the job behind the query with a namespace or folder of your own.

Where SQL can state a query's result, the ``*_sql`` module beside it does so for DuckDB, in the plainest
form. The tests hold the two against each other.
"""
