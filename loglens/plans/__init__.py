"""End-to-end jobs: read the landed tables of a folder, run the operators, write outputs.

Each public ``name(spark, base_dir)`` function returns its result as a
DataFrame (nothing is collected); ``run_*`` functions also write the outputs
a scheduled job produces.
"""
