"""The star build and the reports, written as DataFrame plans."""
