"""Ready-to-run jobs, grouped by dataset.

Every job is a function ``job(spark, tables, *, ...) -> DataFrame``. ``tables`` is the folder containing the input
tables defined in :mod:`veilframe.sources.tables`, and the keyword arguments configure the job. Jobs that write data
take an ``output`` folder, by default a new one under ``spark.checkpoint.dir``. Jobs that sample noise take a secret
``seed``.

Jobs that can be expressed in plain SQL have a reference query in an adjacent ``<job>.sql`` file, and the tests
compare the two results.
"""

from importlib import resources


def load_sql_statements() -> dict[str, str]:
    """Load the available DuckDB reference queries, keyed by job name. Queries read input tables as same-named views."""
    subdirs = (entry for entry in resources.files(__name__).iterdir() if entry.is_dir())
    sql_files = (
        file
        for subdir in subdirs
        for file in subdir.iterdir()
        if file.name.endswith(".sql")
    )
    return dict(
        sorted(
            (file.name.removesuffix(".sql"), file.read_text(encoding="utf-8"))
            for file in sql_files
        )
    )
