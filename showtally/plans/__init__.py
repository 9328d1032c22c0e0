"""The four published reports, their backfills and the runner for their triggers."""
