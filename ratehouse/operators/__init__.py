"""Generic DataFrame operators, parameterised by column and key names so that they work on any table."""
