"""Models trained on viewing history and on the assistant's logs."""
