"""Named jobs over a folder of tables.

Every job is a function ``job(spark, tables_dir) -> DataFrame``: it reads the Parquet tables
in ``tables_dir`` (the ``feed_messages`` log, ``readings``, ``journeys`` and
``journey_steps``), runs on Spark and returns the result without collecting it.  Jobs that
stream or land data write under a new folder inside the session's ``spark.checkpoint.dir``.
"""
