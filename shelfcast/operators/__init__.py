"""Generic DataFrame operators, parameterised by column name and free of retail-specific logic."""
