"""End-to-end jobs over a folder of input tables.

Every job is a function ``(spark, tables_dir, **parameters) -> DataFrame``. ``tables_dir``
holds one Parquet table per name (``zone_lookup``, ``trips``, ``cgm_readings``,
``patients``, ``food_log``, ``trip_codes``). Jobs that write tables take an output folder
parameter; when it is omitted they write under a fresh folder inside the shared folder
named by ``spark.checkpoint.dir``.
"""
