"""Generic DataFrame operators, independent of the hockey data model."""
