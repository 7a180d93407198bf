"""DataFrame -> DataFrame building blocks. Each takes and returns lazy DataFrames, so a
job composes them into one plan that Catalyst optimises as a whole."""
