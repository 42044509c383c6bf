"""Sources and sinks: input tables, replaceable table store, CSV edges, workspace folders."""
from panelmart.sources.store import TableStore
from panelmart.sources.tables import INPUT_TABLES, read_table
from panelmart.sources.workspace import checkpoint_root, run_folder, workspace

__all__ = ["INPUT_TABLES", "TableStore", "checkpoint_root", "read_table",
           "run_folder", "workspace"]
