"""Table builds (Silver, Gold), reports, checks and jobs composed from the operators."""
