"""End-to-end jobs and ready-made reports over a folder of tables.

Each ``run_*`` function takes a Spark session and the folder holding the
project's Parquet tables and returns a lazy DataFrame (jobs that write also
return what they wrote).  Parameters default to the dashboard's usual choices
and can be overridden.
"""
