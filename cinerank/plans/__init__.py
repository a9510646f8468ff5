"""Query plans: each function takes ``(spark, tables_dir)``, reads the stored
tables it needs and wires operators into one DataFrame.  Constants ending in
``_SQL`` state the same result in plain SQL over views named like the tables;
the test-suite runs them on DuckDB and compares.
"""
