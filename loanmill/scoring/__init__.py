"""Portfolio estimates: approximate distributions, and default and loss models."""
