"""Named queries. Each takes ``(spark, data_dir)``, where ``data_dir`` holds ``<table>.parquet`` tables."""
