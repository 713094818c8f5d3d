"""DataFrame -> DataFrame operators: events, statistics, panels and merges."""
