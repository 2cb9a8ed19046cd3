"""Jobs: read the stored tables, run the operators, write new table versions."""
