"""Validation and conversion of the `h:m:s` strings that devices send."""
