"""Marts, exports, refresh runs and the named jobs built from the operators."""
