"""Sources and sinks: input datasets, delimited files, stored tables, outboxes and warehouses."""
