"""Jobs that write to the warehouse: load, build, merge, refresh and export."""
