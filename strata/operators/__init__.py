"""DataFrame -> DataFrame operators, parameterized by column names."""
