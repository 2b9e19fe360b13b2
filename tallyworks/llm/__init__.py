"""Operators for preparing text corpora for language-model training."""

from tallyworks.session import ship_functions_by_value

ship_functions_by_value()
