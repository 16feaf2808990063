"""An airline flight and maintenance data mart, built, validated and refreshed with Spark."""

__version__ = "0.1.0"
