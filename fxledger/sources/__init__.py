"""Sources and sinks: input tables, the landed CSV feed, warehouse tables."""
