"""Ready-to-run jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder of Parquet tables named like the raw inputs
(``messages.parquet``, ``scored_comments.parquet`` ...). Jobs that store
results write under the session's ``spark.checkpoint.dir``.
"""
