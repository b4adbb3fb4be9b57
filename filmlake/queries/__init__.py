"""Entry points that run each plan and job with its standard parameters, as functions of ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``<name>.parquet``: the catalog, ``api_responses``, ``search_keywords``
and ``user_requests``. It is treated as read-only. Queries that write operate on a copy of the affected tables, in a
new directory under the shared checkpoint directory that is retained until the application ends. These functions
therefore also serve as dry runs of the jobs.

Queries that can be expressed in plain SQL have an equivalent in ``sql/<query>.sql``, and the tests compare the two.
"""
