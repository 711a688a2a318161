"""Jobs and reports over a folder of landed tables, each a function of
``(spark, data_dir)`` returning a DataFrame."""
