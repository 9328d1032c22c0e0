"""The report-writing assistant: its workflow and the tables derived from its replies."""
