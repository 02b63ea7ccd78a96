"""Jobs: table reads plus operators, warehouse sinks and the daily run."""
