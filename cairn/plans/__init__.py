"""plans of cairn."""
