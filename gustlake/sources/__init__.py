"""Landing files and catalog tables."""
