"""Jobs and reports.

Each module holds ``DataFrame -> DataFrame`` functions that state what a
report computes, plus a ``run_<name>(spark, tables_dir)`` function that reads
the input tables from ``tables_dir`` and returns the report's DataFrame.
"""
