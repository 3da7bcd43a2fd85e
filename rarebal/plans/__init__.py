"""The stroke-study jobs, each a function of (spark, data_dir), with reference SQL where a result can
be stated exactly."""
