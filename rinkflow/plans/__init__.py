"""The hockey data model built from the generic operators."""
