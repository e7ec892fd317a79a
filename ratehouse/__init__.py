"""Load exchange rate quotes from polled JSON feeds into warehouse tables with change history."""

__version__ = "0.1.0"
