"""Query plans: each function takes (spark, folder, parameters) and returns a DataFrame.

``folder`` holds the Parquet tables ``requests``, ``json_messages``, ``avro_messages`` and
``export_files``. The ``*_SQL`` constants beside the queries state the same results in
DuckDB SQL over those tables (registered as views under their names); tests compare them.
"""
