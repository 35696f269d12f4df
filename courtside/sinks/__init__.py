"""Writing warehouse tables: whole-table replacement, appends, batched commits and merges."""
