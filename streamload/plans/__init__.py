"""Jobs over stored tables: each takes a SparkSession and the folder holding the tables.

Every job reads the named Parquet tables of that folder (``profile_records``,
``loaded_users``, ``stream_batches``, ``api_fetches``, ``payload_schemas``,
``column_contract``) and returns a DataFrame; nothing is collected.
"""
