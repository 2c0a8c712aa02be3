"""Sources and sinks: Parquet tables, delivered text files, delimited output, stages."""

from tallyline.sources.sinks import (
    read_stage,
    stage_complete,
    write_lines,
    write_stage,
)
from tallyline.sources.tables import (
    DRAW_COLUMNS,
    FUEL_COLUMNS,
    LINE_COLUMNS,
    TRIP_COLUMNS,
    read_table,
)

__all__ = [
    "DRAW_COLUMNS",
    "FUEL_COLUMNS",
    "LINE_COLUMNS",
    "TRIP_COLUMNS",
    "read_stage",
    "read_table",
    "stage_complete",
    "write_lines",
    "write_stage",
]
