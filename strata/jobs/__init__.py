"""Runnable jobs over a data folder: one function per job, taking (spark, data_dir).

Each job reads the named tables of ``data_dir`` (``vehicle_messages``,
``feed_responses``, ``csv_drop_lines``, ``state_snapshot``), runs on Spark and
returns a DataFrame. Jobs that write tables do so in a fresh run folder under
the session's shared checkpoint directory and return what they stored.
"""
