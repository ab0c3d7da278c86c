"""Ready-to-run jobs for the monthly monitor run, each a function of (spark, data_dir).

``data_dir`` is the folder holding the input tables as ``<name>.parquet``.
Outputs that a job writes go below the session's shared folder
(``spark.checkpoint.dir``), one subfolder per job; running a job again
replays it in place.
"""
