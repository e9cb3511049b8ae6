"""Query plans: one function per query, each taking (spark, data_dir) and
returning a lazy DataFrame over the tables in `data_dir`."""
