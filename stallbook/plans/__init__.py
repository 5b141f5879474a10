"""Named queries. Each takes a SparkSession and a directory of tables and returns a DataFrame.

Queries that modify tables write to ``warehouse_dir``, never to the input directory. If ``warehouse_dir`` is
omitted, the query is a dry run that writes to a new warehouse in the cluster's shared checkpoint directory.
"""
