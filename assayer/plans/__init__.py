"""Jobs that load and maintain a data lake."""
