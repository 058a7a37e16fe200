"""Named analyses over a folder of input tables.

Every public function here takes ``(spark, data_dir)`` and returns a
DataFrame; ``data_dir`` holds the Parquet tables described in
``starling.sources.tables``.
"""
