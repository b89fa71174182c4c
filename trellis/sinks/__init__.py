"""Writers: text folders of formatted lines and Parquet tables."""

from trellis.sinks.text import (
    read_back_lines, write_lines, write_suggestions, write_table, write_vertex_values)

__all__ = ["read_back_lines", "write_lines", "write_suggestions", "write_table", "write_vertex_values"]
