"""Job entry points that run against a directory of input tables.

Every public function in these modules takes `(spark, data_dir)` and returns a DataFrame. Those that write tables
also accept `output_dir`, which defaults to scratch storage that is kept until the application exits.

Each `<QUERY>_SQL` constant is a reference implementation of the corresponding query in plain DuckDB SQL and is not
intended to scale. The tests compare its result with the Spark result.
"""
