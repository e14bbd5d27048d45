"""DataFrame -> DataFrame operators, grouped by the kind of log they serve."""
