"""Jobs taking ``(spark, tables_dir)``: the entry points a pipeline or scheduler calls."""
