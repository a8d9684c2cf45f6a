"""Built-in queries for the shop suite. Each takes a SparkSession and a warehouse or other directory of Parquet tables.

The input directory is never modified. Queries that write tables return data read back from those tables, which remain
in the shared checkpoint directory until the application exits. To keep them, run the equivalent job in ``plans`` or
pass ``output_dir`` where supported. Reference times, cutoff dates and limits are also keyword arguments.
"""
