"""DataFrame transformations for the analysis, independent of where inputs and outputs are stored."""
