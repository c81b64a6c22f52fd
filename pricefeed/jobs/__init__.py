"""Jobs that load and maintain the fact table of daily mean prices."""
