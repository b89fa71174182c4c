"""Queries over a data folder: each takes (spark, folder) and returns a DataFrame.

`folder` holds one `<table>.parquet` per table. Jobs that write results take an
optional output folder; without one they write to a new folder under the
session's checkpoint directory and return what they wrote, read back.
"""

from importlib import resources

TABLES = ("members", "friend_lists", "friend_lines", "page_links", "link_matrix", "arcs",
          "edge_lines", "cables", "ring_slots", "acceptances")


def reference_sql_names() -> list[str]:
    """Queries that have reference SQL (DuckDB dialect) over the tables as views."""
    folder = resources.files(__name__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL stating what query `name` returns."""
    return resources.files(__name__).joinpath("sql", f"{name}.sql").read_text()
