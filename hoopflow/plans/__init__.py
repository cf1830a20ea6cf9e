"""Named jobs over a snapshot folder of tables.

Each public job takes ``(spark, tables_dir)`` (plus keyword options), reads
the tables it needs from ``tables_dir`` and returns a DataFrame.  Jobs that
also write (refined or gold tables, the ledger, the cursor) write into a
fresh workspace below the shared folder named by ``spark.checkpoint.dir``,
or into the table paths passed to them; the snapshot itself is only read.
"""
