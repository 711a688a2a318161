"""DataFrame-to-DataFrame operators over readings, waste, master and run logs."""
