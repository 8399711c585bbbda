"""Association mining, graph analysis and approximate statistics for the registry."""
