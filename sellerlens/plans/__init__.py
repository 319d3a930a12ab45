"""Named jobs: ``run_<name>(spark, tables_dir)`` reads the seller tables and returns a DataFrame.

Each module also states, as DuckDB SQL constants over views named after the
tables, what its jobs return wherever SQL can say it; the test suite runs
both and compares.
"""
