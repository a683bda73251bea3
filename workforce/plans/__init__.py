"""Reports and jobs over a data folder.

Each public function takes a ``SparkSession`` and the path of a data folder
holding ``staff``, ``landed_files``, ``staff_lines`` and ``staff_docs``, and
returns a DataFrame. Constants ending in ``_SQL`` state the same result in
plain SQL over views named after the tables; the tests run them in DuckDB and
compare.
"""
