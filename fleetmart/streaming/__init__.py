"""Tables updated incrementally from streaming sources."""
