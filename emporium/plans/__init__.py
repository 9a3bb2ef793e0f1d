"""Jobs of the warehouse: store loads, warehouse builds, reports and analyses."""
