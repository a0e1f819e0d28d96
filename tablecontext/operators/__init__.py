"""DataFrame operators. They take DataFrames and column names, and never read input tables directly."""
