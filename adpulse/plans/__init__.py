"""Named jobs and reports taking ``(spark, base_dir)``."""
