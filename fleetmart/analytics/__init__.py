"""Reports on the warehouse and its source flight and maintenance records."""
