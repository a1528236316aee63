"""Job logic: silver and gold layers, quality, analytics, approximations, maintenance, graphs, learning."""
